"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that write tables or run streams use a new directory under `spark.checkpoint.dir` and
return the data they wrote. Modules ending in `_sql` contain equivalent DuckDB SQL queries,
which the tests use as reference implementations.
"""
