"""Detect benchmark contamination in documents using only built-in Spark functions."""
