"""Flight-delay analysis and photo joins on Apache Spark."""

__version__ = "0.1.0"
