"""Readers and writers for CSV feeds, Parquet tables, versioned tables, the catalog and scratch space."""
