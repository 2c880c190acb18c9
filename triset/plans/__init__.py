"""Whole jobs over a folder of input tables: each takes (spark, tables_dir) and returns a DataFrame.

Reference SQL constants beside a job state what it returns in plain SQL over the
same tables (registered as views under their table names); the tests run them on
DuckDB and compare.
"""
