"""Standard maintenance runs that update stored tables and optimize their layout."""
