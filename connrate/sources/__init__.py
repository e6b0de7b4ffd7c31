"""Input table readers and helpers for output tables and directories."""
