"""Readers and writers for input tables, CSV lakes, Parquet tables, databases and scratch space."""
