"""Marketplace analytics on PySpark: raw exports to a validated warehouse and demand analysis."""

__version__ = "0.1.0"
