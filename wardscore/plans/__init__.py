"""Batch jobs. Each takes a Spark session and a data directory, and returns a ``DataFrame``.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""
