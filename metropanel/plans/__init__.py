"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries never modify the data directory; any writes go to a scratch warehouse. Each module has a matching
``*_sql`` module with equivalent DuckDB SQL, and the tests verify that both produce the same results.
"""
