"""Starload: load, maintain and analyse a sales star schema with PySpark."""

__version__ = "0.1.0"
