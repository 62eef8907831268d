"""lodestar functions."""
