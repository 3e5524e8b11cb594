"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

A query binds the library's jobs to the tables in ``data_dir`` and to its parameters. Any data it
writes goes to a new work folder. The ``*_sql`` modules provide equivalent DuckDB reference SQL,
and the tests compare the results.
"""
