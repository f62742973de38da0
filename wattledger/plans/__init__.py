"""Tables and reports, organized by subject area.

Each module defines DataFrame-to-DataFrame transformations, followed by its *queries*: functions
that take ``(spark, data_dir)`` and run a transformation on the raw tables in ``data_dir``.

A query that writes its result also takes ``location``, its table's output directory. When rerun
with the same location, a streaming query resumes where it stopped and a batch query overwrites its
table. If omitted, the query starts from scratch in a new directory in the session's workspace.
"""
