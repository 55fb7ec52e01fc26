"""Data sources and sinks: input tables, raw CSV files, stored tables and submissions."""
