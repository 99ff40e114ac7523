"""Batch jobs. Each takes ``(spark, data_dir, settings=None)`` and returns a DataFrame.

``settings`` is a ``Settings`` object or the path to a settings file. The ``sql`` directory contains
equivalent DuckDB queries for every result that can be expressed exactly in SQL.
"""
