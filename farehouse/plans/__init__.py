"""Predefined queries over a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables use a new warehouse under ``spark.checkpoint.dir``, which exists for the
lifetime of the Spark application. Where the result can be expressed in SQL, a DuckDB reference query
with the same name is stored in the same directory.
"""
