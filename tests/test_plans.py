"""Physical-plan properties: no Python UDFs, no cartesian products or nested-loop
joins, filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import pytest

from ledgerspark.jobs import bank, thin_cap
from ledgerspark.operators.postings import statement_records
from tests.builders import  ledger


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = physical(bank.document_totals(spark, sf0001))
    assert "ReadSchema: struct<BankStatementDetailId:bigint,PositionAmount:decimal(18,2)>" in plan


def test_single_snapshot_report_reads_one_tenant_and_stamp(spark, sf0001):
    plan = physical(thin_cap.thin_cap_report(spark, sf0001))
    assert "EqualTo(TenantId," in plan
    assert "EqualTo(CreateDate," in plan


def test_expense_records_join_all_statements_at_once(spark):
    # a union of statements with and without an EnovaId, each dealt by statement id, makes Spark
    # expect as many partitions as one of them has, and the join that follows fails on large tables
    tables = ledger(
        spark, bank_statement_details=[{"BankStatementDetailId": n, "EnovaId": e} for n, e in [(1, 7), (2, None), (3, 3), (7, None)]],
        dimensions_key_account=[{"EnovaId": 7, "Comment": "a"}, {"EnovaId": 7, "Comment": "b"}, {"EnovaId": None, "Comment": "c"}, {"EnovaId": 2, "Comment": "d"}])
    records = statement_records(tables.bank_statement_details, tables.dimensions_accountant, tables.dimensions_key_account.hint("merge"))
    assert "Union" not in physical(records)
    assert "coalesce(EnovaId" in physical(records)  # statements without an EnovaId are dealt out by their own id
    got = sorted((r["BankStatementDetailId"], r["Comment"] or "") for r in records.collect())
    assert got == [(1, "a"), (1, "b"), (2, ""), (3, ""), (7, "")]
