"""Batch jobs that read files and maintain tables. Invalid input is quarantined and counted; it never fails a run."""
