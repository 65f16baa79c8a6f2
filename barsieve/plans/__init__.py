"""Batch jobs. Each takes ``(spark, data_dir)`` and keyword options, and returns a DataFrame.

Each module has a companion ``NAME_sql.py`` with equivalent DuckDB SQL queries used by the tests.
"""
