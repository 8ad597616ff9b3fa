"""Standard runs of the streaming jobs. Each stops after processing all available input."""
