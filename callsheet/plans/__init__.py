"""Jobs and queries, organised by domain.

Functions that take ``(spark, tables)`` read a folder of input tables and return their result,
writing intermediate data to a new folder under ``spark.checkpoint.dir``. Companion functions
run the same logic on caller-supplied DataFrames and paths.

Each package's ``sql`` module provides a readable reference implementation in plain DuckDB SQL,
which the tests compare the Spark results against.
"""
