"""Reading and writing: typed input tables, per-day CSV files, state storage
through Hadoop file systems, and parallel JDBC reads."""
