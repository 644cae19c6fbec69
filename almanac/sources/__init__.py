"""Sources and sinks: Parquet tables, headed CSV text, CSV output."""
