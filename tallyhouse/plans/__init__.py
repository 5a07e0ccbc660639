"""Named queries. Each takes a SparkSession and a dataset directory, and returns a DataFrame.

Queries that also write files or tables take an ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. The files in ``sql/`` independently define the expected results.
"""
