"""Predefined queries over a directory of feed tables, each a function of ``(spark, data_dir)``.

A query that wraps a file or streaming job runs that job in a scratch directory and returns its
published output. Queries that can be expressed in SQL are followed by an equivalent DuckDB
statement named ``<NAME>_SQL``; the tests compare the results of the two.
"""
