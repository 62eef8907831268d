"""Readers and parsers for landed tables and awkward formats."""
