"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

A query runs an operator or job on the input tables in a data directory. Queries that write outputs
use a scratch folder and return the data read back from it; call the job directly to keep the
outputs. Where a result can be expressed in SQL, a constant next to the query holds the DuckDB
equivalent, and the tests compare the two.
"""
