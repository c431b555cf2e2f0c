"""Output sinks: Parquet tables, report files and the console."""
