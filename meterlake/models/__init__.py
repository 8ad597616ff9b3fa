"""Models trained on readings. Most are fitted per meter, on daily or hourly series bounded by the date range."""
