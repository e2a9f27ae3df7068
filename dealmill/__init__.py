"""PySpark jobs that turn a membership retailer's prices, offers and audiences into savings data."""

__version__ = "0.1.0"
