"""Spark jobs, organized by domain.

A job is a function of `(spark, data_dir)` that reads `<table>.parquet` inputs from that directory
and returns its result. Jobs that also write tables take an optional `output` directory. The other
functions are the DataFrame transformations that the jobs use. Each domain's `sql` module provides
DuckDB reference queries, which the tests compare with the job results.
"""
