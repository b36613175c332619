"""Readers and writers for CSV exports, Parquet tables, the model store and databases."""
