"""Batch jobs that read input, run the analyses or ingest steps, and write the results."""
