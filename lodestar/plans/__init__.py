"""lodestar plans."""
