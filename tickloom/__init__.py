"""Exchange market data on Spark: from raw feed frames to minute metrics, features and direction models."""

__version__ = "0.2.0"
