"""Job storage: scratch space and crash-safe Parquet tables."""
