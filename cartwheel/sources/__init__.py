"""Readers: declared schemas, table loading, JSON/CSV files and landed raw files."""
