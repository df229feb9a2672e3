"""Readers and writers: Parquet inputs, delimited files, feed dumps, JDBC and stored tables."""
