"""Turn a stream of health-insurance claim events into clean tables and reports, on Spark."""

__version__ = "0.1.0"
