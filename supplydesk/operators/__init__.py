"""DataFrame operators: each takes DataFrames (and plain parameters) and returns a DataFrame."""
