"""Batch jobs. Each takes a SparkSession and the source directory and returns a DataFrame.

Jobs that persist results also take ``output``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules define the exact expected results in DuckDB SQL.
"""
