"""Validate, clean and analyse catalogues of software products with Apache Spark."""

__version__ = "0.1.0"
