"""DataFrame operators. Each takes and returns DataFrames and performs no action, so a
caller can compose them into one plan for Catalyst to optimise."""
