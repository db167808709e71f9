"""Telemetry analytics on Spark: cleaning, modelling, evaluation and scaling policies."""

__version__ = "0.1.0"
