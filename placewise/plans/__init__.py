"""Batch queries and jobs over a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql``
module holds the DuckDB reference queries that the tests compare its sibling module against.
"""
