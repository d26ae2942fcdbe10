"""Batch jobs. Each takes a Spark session and a data directory, and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a job can be expressed in plain SQL, a sibling ``*_sql`` module
provides a brute-force DuckDB reference implementation that the tests compare it against.
"""
