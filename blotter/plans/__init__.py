"""Batch jobs and reports, with one package per domain.

Each job provides a reusable function over DataFrames and tables, and a ``(spark, data_dir)`` entry
point that runs it on a dataset directory.
"""
