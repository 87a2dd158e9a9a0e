"""Batch jobs and the named queries that run them on a directory of Parquet tables.

A job takes paths, writes its output files and returns ``Reports``. A named query takes
``(spark, data_dir)`` and returns a single DataFrame.
"""
