"""Consume, checkpoint and audit sharded, ordered event logs with Apache Spark."""

__version__ = "0.1.0"
