"""I/O utilities for text files, feed layouts, record tables, scratch storage and job outputs."""
