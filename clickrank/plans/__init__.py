"""Ready-to-run jobs.

Each job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write data also take a
``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module contains
DuckDB reference queries for the matching job module, and the tests compare job output against those queries.
"""
