"""Predefined queries over a data directory that holds the input tables as ``<name>.parquet``.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write intermediate tables use a scratch
directory; use the jobs in ``warmtrace.plans`` to choose the output location. Each ``*_sql`` module is an independent
DuckDB SQL reference implementation of the corresponding query module, and the tests compare their results.
"""
