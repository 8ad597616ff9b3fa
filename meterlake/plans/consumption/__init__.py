"""Standard runs for consumption reports."""
