"""Predefined queries over a directory of input tables, each a function of `(spark, data_dir)`.

Queries that write tables use a new directory under `spark.checkpoint.dir`. Where a query can be
expressed in plain SQL, an adjacent `*_SQL` constant holds the DuckDB equivalent for a UTC
session, and the tests assert that both return the same result.
"""
