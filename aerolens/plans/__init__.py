"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

Each ``*_sql`` module holds DuckDB reference queries for the matching Spark module; the tests compare their results.
"""
