"""Storage layer: the store's Parquet tables and shared scratch space."""
