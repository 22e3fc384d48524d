"""Writers: the Parquet lake, warehouse tables, JDBC databases and ride topics."""
