"""Pitch data, run-value models and model monitoring on Spark."""

__version__ = "0.1.0"
