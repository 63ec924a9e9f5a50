"""Boosted-tree models: features, training, tuning, persistence and registration."""
