"""A posting run that sets aside statements it cannot post instead of failing.

Two zero divisors stop a plain run: cost positions that total zero, and a zero payment
without a stated exchange rate.  Statements that have either are found before anything is
divided.  They go to a quarantine table with the reason, all others are posted, and both
tables are committed together as one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.allocation import ID, document_totals
from ledgerspark.operators.postings import with_amounts
from ledgerspark.plans.bank_postings import posting_rows, statement_pairs
from ledgerspark.sources.tables import LedgerTables
from ledgerspark.sources.versioned import VersionedTable

c = F.col
POSTED, ZERO_TOTAL, ZERO_PAYMENT = "posted", "zero_total", "zero_payment"


def unpostable_statements(tables: LedgerTables) -> DataFrame:
    """Id and ``Outcome`` of each statement that would stop a plain run."""
    statements = tables.bank_statement_details
    totals = document_totals(tables.dimensions_controlling).filter(c("DocumentAmount") == 0).select(ID)
    zero_total = statements.select(ID).join(totals, on=ID, how="left_semi")
    pairs = statement_pairs(tables, statements.join(totals, on=ID, how="left_anti")).transform(with_amounts)
    zero_payment = pairs.filter(c("ExchangeRate").isNull() & (c("PlatnosciKwotaAmount") == 0)).select(ID).distinct()
    return zero_total.withColumn("Outcome", F.lit(ZERO_TOTAL)).unionByName(zero_payment.withColumn("Outcome", F.lit(ZERO_PAYMENT)))


def post_with_quarantine(tables: LedgerTables, root: str) -> DataFrame:
    """Replaces the tables ``postings`` and ``quarantine`` under ``root``.

    Returns one row per statement: its id, ``Outcome`` and the ``Rows`` posted for it.
    """
    spark, table = tables.spark, VersionedTable(tables.spark, root)
    statements = tables.bank_statement_details
    with table.new_version() as folder:
        unpostable_statements(tables).write.parquet(f"{folder}/quarantine")
        aside = spark.read.parquet(f"{folder}/quarantine")
        posting_rows(tables, statements.join(aside, on=ID, how="left_anti")).write.parquet(f"{folder}/postings")
    rows = spark.read.parquet(table.current_path("postings")).groupBy(ID).agg(F.count(F.lit(1)).alias("Rows"))
    aside = spark.read.parquet(table.current_path("quarantine"))
    return (statements.select(ID).join(aside, on=ID, how="left").join(rows, on=ID, how="left")
            .select(ID, F.coalesce("Outcome", F.lit(POSTED)).alias("Outcome"), F.coalesce("Rows", F.lit(0)).cast("bigint").alias("Rows")))
