"""Sources and sinks: declared schemas, Parquet and CSV tables, raw file ingestion and shared scratch space."""
