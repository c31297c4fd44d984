"""App-store market analytics for a game publisher, built on Apache Spark."""

__version__ = "0.1.0"
