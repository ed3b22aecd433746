"""Readers and writers for input tables, CSV files, intermediate tables and job outputs."""
