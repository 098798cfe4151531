"""Spark jobs for keyed records: top-N rankings, lookup joins and time series."""

__version__ = "0.1.0"
