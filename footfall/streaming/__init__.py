"""Streaming queries that update warehouse tables as Parquet files arrive in landing zones."""
