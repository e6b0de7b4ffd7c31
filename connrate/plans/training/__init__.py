"""Training jobs and experiments for the connection models."""
