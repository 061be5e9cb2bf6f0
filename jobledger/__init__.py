"""Load, version and summarise job postings on Spark."""

__version__ = "0.1.0"
