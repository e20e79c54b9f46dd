"""Batch jobs and report queries, one module per data domain."""
