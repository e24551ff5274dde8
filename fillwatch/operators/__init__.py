"""Check operators: DataFrames in, DataFrames out."""
