"""Structured Streaming jobs that update batch results incrementally, exactly once across restarts.

Each job takes streaming DataFrames and an output folder, and returns the started query. By default
it processes all available input and stops; with an ``interval`` it keeps running.
"""
