"""Table sources: declared schemas, parquet and JDBC readers, landed JSON feeds."""
