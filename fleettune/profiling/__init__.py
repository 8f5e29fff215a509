"""Optimizer-style table, column, histogram and key statistics, computed as DataFrames."""
