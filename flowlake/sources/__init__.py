"""Sources and sinks: Parquet and CSV files, topics, JDBC, versioned tables, cursors."""
