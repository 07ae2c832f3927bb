"""Reading and writing tables: Parquet, CSV, JDBC, zip archives, raw grid files and
versioned snapshots."""
