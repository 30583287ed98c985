"""A retail bank's warehouse load, reports, risk analytics and streaming jobs, written for Apache Spark."""

__version__ = "0.1.0"
