"""ledgerspark: accounting back-office jobs as Spark DataFrame pipelines.

The library turns bank-statement lines into purchase-register postings, builds
the thin-cap (debt financing cost) report from trial-balance snapshots, and
merges stored settlement reports.  Every step is a DataFrame-in, DataFrame-out
operator built from Spark SQL built-ins, so one job covers every tenant and
reporting date at once.
"""

__version__ = "0.1.0"
