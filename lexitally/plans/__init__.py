"""Batch jobs and reports.

Each comes in two forms: a reusable function that takes DataFrames and paths, and a query that takes
``(spark, data_dir)`` and applies it to the tables in a data directory. A ``.sql`` file named after
a query holds the equivalent DuckDB SQL, and the tests check that the results match.
"""
