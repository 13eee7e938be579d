"""Sources and sinks: Parquet tables, extract text files, event rendering, outputs."""
