"""Batch jobs. Each takes a SparkSession and the path to the raw tables, and returns a DataFrame.

Jobs that write tables also take ``output``, the ``Warehouse`` directory, which defaults to a new
directory under ``spark.checkpoint.dir``. The files in ``sql`` are DuckDB reference queries for the
jobs with exact results, and the tests compare the job output against them.
"""
