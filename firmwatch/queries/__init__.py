"""Predefined queries, each a function that takes ``(spark, data_dir)`` and returns a DataFrame.

Queries run the library's operators and jobs on the input tables in ``data_dir`` with the fixed parameters
in :mod:`firmwatch.queries.settings`. Jobs write to a new warehouse under ``spark.checkpoint.dir`` and never
modify their inputs. The ``.sql`` file with the same name as a query defines its expected result in DuckDB SQL.
"""
