"""Storage layer for results: partitioned Parquet tables that any Spark reader can open."""
