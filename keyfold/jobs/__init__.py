"""Batch jobs from input paths to an output folder. Each can be stopped and run again safely."""
