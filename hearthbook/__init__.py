"""Multi-household portfolio, budget and market analytics on Spark."""

__version__ = "0.1.0"
