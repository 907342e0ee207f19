"""Batch and streaming analytics for fleets of temperature and humidity sensors, on PySpark."""

__version__ = "0.1.0"
