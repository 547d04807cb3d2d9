"""Streaming jobs that incrementally maintain tables.

These jobs accept arbitrarily late data, so a watermark could never evict state from Spark's state
store. State is kept in tables partitioned by day instead: a micro-batch reads only the partitions
it touches and writes only the rows it changes. Every step is idempotent, so a job restarted with
the same output folder resumes without losing or duplicating rows.

By default, each job processes all available data and returns its table. Given a trigger
``interval`` such as '5 minutes', it keeps running instead.
"""
