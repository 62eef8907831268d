"""lodestar operators."""
