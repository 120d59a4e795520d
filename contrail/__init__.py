"""Spark jobs and analytics for aircraft position reports and flight legs."""

__version__ = "0.1.0"
