"""Standard runs for the models."""
