"""Batch jobs.

Jobs that take ``(spark, tables)`` read their inputs from the ``tables`` folder and return their
result. Jobs that also take ``output`` write tables there, by default to a new folder under
``spark.checkpoint.dir``.
"""
