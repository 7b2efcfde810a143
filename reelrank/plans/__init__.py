"""Predefined queries. Each takes a SparkSession and ``sf_dir``, the input table directory.

Each ``x_sql`` module holds the DuckDB reference queries used to test module ``x``.
"""
