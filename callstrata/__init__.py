"""Network reliability metrics from raw mobile call records, built on Apache Spark."""

__version__ = "0.1.0"
