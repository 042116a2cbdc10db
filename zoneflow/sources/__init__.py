"""Sources and sinks: Parquet tables, JDBC, well-known binary and XML transfer."""
