"""Batch jobs: each one composes operators, stores the result and returns a report."""
