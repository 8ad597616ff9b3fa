"""Reports over stored readings. Each takes and returns DataFrames, and none depends on the current time."""
