"""Predefined queries over a directory of Parquet input tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write intermediate
tables create a scratch warehouse under ``spark.checkpoint.dir`` and log its path. Where the written
table is the main output, an optional ``warehouse_dir`` selects a persistent warehouse in which the table
is overwritten. To merge or stream into a persistent warehouse, use the functions in ``jobs`` and ``streaming``.

Each module has a matching ``*_sql`` module with equivalent DuckDB SQL, used as the reference in tests.
"""
