"""Storage layer: Parquet directories, versioned tables, catalog tables and scratch space."""
