"""Reading and writing the season tables: Parquet, JDBC, snapshots and report sinks."""
