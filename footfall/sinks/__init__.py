"""Output sinks for Parquet tables, relational databases and key-value stores."""
