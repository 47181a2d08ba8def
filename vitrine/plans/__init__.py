"""The analyses: each function takes a validated ``Store`` and returns a DataFrame."""
