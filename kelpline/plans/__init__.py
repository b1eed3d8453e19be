"""Batch jobs: each takes a SparkSession and the raw data directory, and returns a DataFrame.

Jobs that write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""
