"""Features, boosted-tree models and evaluation for hourly air-quality readings, on Spark."""

__version__ = "0.1.0"
