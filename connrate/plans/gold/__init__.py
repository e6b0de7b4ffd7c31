"""Jobs that build, sample, maintain and profile the gold tables used for model training."""
