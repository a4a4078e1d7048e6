"""Batch and streaming sources for archived Parquet tables and landed CSV files."""
