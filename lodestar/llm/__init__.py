"""Preparing text corpora for training language models: tokens, duplicates, filters, packing.

Nothing else in the library imports this subpackage.
"""
