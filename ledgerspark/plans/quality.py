"""Input checks: rows that the ledger jobs treat specially, counted per table.

Every check is one aggregation; nothing is dropped or changed.  The result
always has one row per (table, check), with zero when nothing fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import json as J
from ledgerspark.sources.tables import LedgerTables

c = F.col
ID = "BankStatementDetailId"


def _count(df: DataFrame, table: str, check: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("Failing")).select(
        F.lit(table).alias("TableName"), F.lit(check).alias("CheckName"), "Failing")


def _extra_rows(df: DataFrame, keys: list[str], table: str, check: str) -> DataFrame:
    """Rows beyond the first of each group (NULL keys form a group)."""
    per_group = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_group.agg(F.coalesce(F.sum(c("n") - 1), F.lit(0)).cast("bigint").alias("Failing")) \
                    .select(F.lit(table).alias("TableName"), F.lit(check).alias("CheckName"),
                            "Failing")


def bad_json(df: DataFrame) -> F.Column:
    """Payload is NULL, not valid JSON, or an empty array."""
    doc = F.try_parse_json(c("Data"))  # counts what J.parse would fail on
    return c("Data").isNull() | doc.isNull() | F.coalesce(F.size(J.elements(doc)) == 0,
                                                          F.lit(False))


def input_quality_report(tables: LedgerTables) -> DataFrame:
    dc = tables.dimensions_controlling
    statements = tables.bank_statement_details.select(ID)
    checks = [
        _count(dc.filter(c(ID).isNull()), "dimensions_controlling", "null_statement"),
        _count(dc.filter(c(ID).isNotNull()).join(statements, on=ID, how="left_anti"),
               "dimensions_controlling", "orphan_statement"),
        _extra_rows(dc, dc.columns, "dimensions_controlling", "repeated_row"),
        _extra_rows(tables.dimensions_accountant.filter(c(ID).isNotNull()), [ID],
                    "dimensions_accountant", "extra_record"),
        _extra_rows(tables.dimensions_key_account, ["EnovaId"], "dimensions_key_account",
                    "extra_record"),
        _extra_rows(tables.trial_balance_amounts, ["AccountId", "CreateDate"],
                    "trial_balance_amounts", "extra_record"),
    ]
    for name in ("map_entries", "enova_amounts", "report_data"):
        t = tables.table(name)
        checks.append(_count(t.filter(bad_json(t)), name, "bad_json"))
    out = checks[0]
    for ch in checks[1:]:
        out = out.unionByName(ch)
    return out
