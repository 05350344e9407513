"""Batch jobs that write to lakes and tables. Each is safe to interrupt at any point and rerun."""
