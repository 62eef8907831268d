"""lodestar streaming."""
