"""Subscription and attendance analytics for a school, built from Spark DataFrame operations."""

__version__ = "0.1.0"
