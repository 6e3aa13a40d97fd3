"""Daily re-posting of the statements paid in a date window.

The postings table is kept in partitions by register month (see
:mod:`ledgerspark.sources.partitioned`).  A run computes the rows of the window's
statements over all positions and records present now, finds the months that hold old or
new rows of them, and rewrites only these months: without the old rows of the window's
statements (also when the new run produces none for them), with the new ones.  All other
months keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.allocation import ID
from ledgerspark.operators.postings import POSTING_SCHEMA
from ledgerspark.plans.bank_postings import posting_rows
from ledgerspark.session import work_dir
from ledgerspark.sources.partitioned import PartitionedTable, labels_of
from ledgerspark.sources.tables import LedgerTables

c = F.col


def register_month() -> F.Column:
    """Month of the register date as ``2024-03``; NULL without one."""
    return F.date_format("DataEwidencji", "yyyy-MM")


def postings_table(spark: SparkSession, root: str) -> PartitionedTable:
    """The stored postings at ``root``."""
    return PartitionedTable(spark, root, POSTING_SCHEMA)


def store_postings(rows: DataFrame, root: str) -> PartitionedTable:
    """Replaces the whole postings table at ``root``."""
    table = postings_table(rows.sparkSession, root)
    table.replace(rows, register_month(), labels_of(rows, register_month()) | table.folders().keys())
    return table


def window_statements(statements: DataFrame, start, end) -> DataFrame:
    """Statements whose payment date lies in ``[start, end)``."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return statements.filter((c("PaymentDate") >= lo) & (c("PaymentDate") < hi))


def scoped_to(tables: LedgerTables, statements: DataFrame) -> LedgerTables:
    """The tables with positions and records narrowed to the given statements.

    A statement's totals and pairs depend only on its own positions and
    records, so the run aggregates and shuffles the window's rows only; the
    statement list is small and the semi joins can be broadcast.
    """
    ids = statements.select(ID)
    enova = statements.select("EnovaId").filter(c("EnovaId").isNotNull()).distinct()
    return (tables
            .with_table("dimensions_controlling",
                        tables.dimensions_controlling.join(ids, on=ID, how="left_semi"))
            .with_table("dimensions_accountant",
                        tables.dimensions_accountant.join(ids, on=ID, how="left_semi"))
            .with_table("dimensions_key_account",
                        tables.dimensions_key_account.join(enova, on="EnovaId", how="left_semi")))


def repost_window(tables: LedgerTables, table_root: str, start, end) -> set[str]:
    """Replaces the window's statements in the table at ``table_root``; returns the months rewritten."""
    spark, table = tables.spark, postings_table(tables.spark, table_root)
    in_window = window_statements(tables.bank_statement_details, start, end)
    path = work_dir(spark, "reposted")
    posting_rows(scoped_to(tables, in_window), statements=in_window).write.parquet(path)
    fresh, ids = spark.read.schema(POSTING_SCHEMA).parquet(path), in_window.select(ID)
    old = table.read().select(ID, "DataEwidencji").join(ids, on=ID, how="left_semi")
    months = labels_of(fresh, register_month()) | labels_of(old, register_month())
    if months:
        kept = table.read(months).join(ids, on=ID, how="left_anti")
        table.replace(kept.unionByName(fresh), register_month(), months)
    return months
