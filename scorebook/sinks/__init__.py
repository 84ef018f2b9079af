"""Writers for Parquet tables with SQL views, upsertable tables, JDBC databases and CSV."""
