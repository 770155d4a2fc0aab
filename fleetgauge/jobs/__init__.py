"""Jobs over a data directory: each reads the tables it needs and returns a DataFrame."""
