"""DataFrame operators. Each takes and returns DataFrames (or a fitted model
with ``transform``); column names and thresholds are parameters."""
