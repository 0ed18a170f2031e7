"""Predefined queries over a data directory. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries that run a job write their output to a new directory under ``spark.checkpoint.dir``. Queries expressible in SQL
have an equivalent DuckDB statement named ``<NAME>_SQL``, and the tests compare the two results.
"""
