"""Maintenance runs for entire data stores."""
