"""Predefined queries that take a SparkSession and an input directory and return a DataFrame.

Queries that write data use a temporary store. Most queries have an accompanying ``.sql`` file
with the equivalent DuckDB SQL; see ``statements``.
"""
