"""Predefined jobs for the retailer dataset.

Each job takes a SparkSession and a directory of Parquet tables and returns a DataFrame. Jobs pass
tables, dates and sizes to the operators, which implement the logic. Jobs that write output default
to a new directory under ``spark.checkpoint.dir``.

Each ``<name>_sql`` module contains DuckDB reference queries for the jobs in ``<name>``; the tests
compare their results.
"""
