"""Sources and sinks: APIs, object stores, landed files and partitioned Parquet tables."""
