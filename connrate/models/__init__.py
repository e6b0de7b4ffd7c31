"""Feature encoding, training, persistence and scoring for the connection models, using Spark ML."""
