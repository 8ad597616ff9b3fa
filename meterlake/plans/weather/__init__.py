"""Standard runs that fetch, store and analyze weather data."""
