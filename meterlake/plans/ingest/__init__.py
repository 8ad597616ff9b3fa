"""Standard runs that ingest, validate and export files."""
