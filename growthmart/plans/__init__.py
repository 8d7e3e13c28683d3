"""Spark jobs, organized by topic.

In each subpackage, ``jobs`` holds the entry points, which take ``(spark, data_dir)`` and handle all I/O.
The other modules contain DataFrame transformations, and ``sql`` provides the equivalent DuckDB
reference queries that the tests compare against.
"""
