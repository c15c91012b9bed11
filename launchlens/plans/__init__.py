"""Predefined queries. Each takes a SparkSession and the directory containing the input tables.

Each ``<name>_sql`` module implements the queries of ``<name>`` in DuckDB SQL, as a reference for the tests.
"""
