"""Writers for text lines, Parquet tables, JDBC tables and batch-keyed tables."""
