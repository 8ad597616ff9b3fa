"""Standard runs for the dashboard and its accounts."""
