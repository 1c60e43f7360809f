"""Whole jobs over a folder of input tables, one function per query.

Each job takes ``(spark, root)`` where ``root`` holds the service's tables as
``<name>.parquet`` and returns a DataFrame.  Jobs that publish tables write
them under the session's shared checkpoint folder.
"""
