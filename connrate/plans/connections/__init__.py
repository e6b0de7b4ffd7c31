"""Jobs that return one row per possible connection."""
