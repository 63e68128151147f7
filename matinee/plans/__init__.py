"""Predefined queries over a directory of input tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that write data use a new
directory under ``spark.checkpoint.dir``. Each query module has a matching ``*_sql`` module with
equivalent DuckDB SQL, and the tests check that both produce the same results.
"""
