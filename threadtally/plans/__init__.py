"""Named queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is an export directory and is never modified. Queries over the stored tables also
accept an archive directory. A query that wraps a job or stream runs it in a scratch directory and
returns its output. Dates and cursors are keyword arguments with fixed defaults for reproducibility.

Queries that can be expressed in plain SQL have an equivalent in ``sql/<name>.sql``.
"""
