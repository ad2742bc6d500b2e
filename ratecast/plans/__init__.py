"""Batch jobs.

Each job takes a Spark session and the ``source`` of its input tables, and returns a DataFrame.
Jobs that persist data write to ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module contains DuckDB reference queries that the tests
use to verify the corresponding jobs.
"""
