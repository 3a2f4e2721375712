"""Batch jobs that read input directories, apply operators and publish the results."""
