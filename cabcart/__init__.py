"""Spark jobs and reports for taxi trip records and a small online shop."""

__version__ = "0.1.0"
