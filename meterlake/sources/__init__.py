"""Data source readers. All schemas are declared explicitly, never inferred from the data."""
