"""Batch jobs on the source's change feed."""
