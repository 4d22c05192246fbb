"""Move, merge and verify tables with Apache Spark."""

__version__ = "0.1.0"
