"""Operators for the assignment pipeline. Each takes and returns DataFrames."""
