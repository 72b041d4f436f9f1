"""Condition monitoring for milling machines on Apache Spark."""

__version__ = "0.1.0"
