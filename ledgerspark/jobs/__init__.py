"""Job entry points: each takes ``(spark, tables_folder)`` and returns a DataFrame.

These are what the command line (``python -m ledgerspark``) runs.  Parameters
that a job needs beyond the tables (a tenant, a snapshot stamp, a date window)
are keyword arguments; when left out they are derived from the tables, as
documented on each job.
"""
