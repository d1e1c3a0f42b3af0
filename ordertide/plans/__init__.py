"""Batch jobs and reports.

Functions that take ``(spark, data)`` read from a data directory that holds each input table as
``<name>.parquet``. Jobs that write results take an ``output`` directory, which defaults to a new one under
the cluster's shared directory.
"""
