"""Exact substring deduplication using a logarithmic number of sparse suffix arrays.

``arrays`` builds and scans suffix arrays within a task, ``index`` stores the levels that batches
are matched against, and ``repeats`` extends the matches to exact spans and removes them.
"""
