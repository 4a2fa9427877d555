"""Order analytics on Apache Spark: from a shop's source tables to a validated sales warehouse."""

__version__ = "0.1.0"
