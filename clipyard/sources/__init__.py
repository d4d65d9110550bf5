"""Data sources and sinks: raw Parquet, delimited text, job output and the catalog."""
