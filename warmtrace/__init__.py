"""Identify temperature drivers across any number of climate studies with Apache Spark."""

__version__ = "0.1.0"
