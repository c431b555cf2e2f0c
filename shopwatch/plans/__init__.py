"""Predefined queries that take ``(spark, data_dir)`` and read the shop's raw tables.

A query that wraps a job runs it end to end, in drain mode if it is a streaming job. It writes to a
new directory under ``spark.checkpoint.dir`` and returns the output table. Invalid rows are skipped.
"""
