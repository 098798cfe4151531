"""Operators that turn crawled pages and raw documents into training data for language models.

The rest of the library does not depend on this package.
"""
