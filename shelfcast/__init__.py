"""Retail demand forecasting and inventory risk on Spark."""

__version__ = "0.1.0"
