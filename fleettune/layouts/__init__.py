"""Layouts: the equivalent of indexes for tables stored as Parquet files.

A layout is a materialized copy of a table sorted by key. Each file and row group covers a narrow key range, so a
filter on the key skips most of the data. This package builds layouts, keeps them up to date, measures the
fragmentation of stored tables, and restores their sort order.
"""
