"""Runnable jobs: each takes a Spark session and the folder of landed tables.

Every job reads the landed ``persons``, ``companies`` or ``task_runs``
tables (``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that
write keep their output below the session's shared folder
(``spark.checkpoint.dir``).  Where a job's result can be stated in plain SQL
the module carries that SQL as a constant, used by the tests as an
independent check over the same tables.
"""
