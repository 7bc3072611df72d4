"""DataFrame plans: each job takes DataFrames and a RunConfig and returns a DataFrame."""
