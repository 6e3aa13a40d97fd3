"""No payload is lost silently, and rows with NULL keys find their own group."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from ledgerspark.operators.report_tree import with_subtotals
from ledgerspark.plans import settlements as P
from ledgerspark.plans.bank_reports import approx_distinct_counterparties
from ledgerspark.plans.quality import input_quality_report
from ledgerspark.plans.thin_cap import mapping_changes_between
from tests.builders import frame, ledger

STAMP = dt.datetime(2024, 1, 1)


def reports(spark, *data, tenant=None, stamp=None):
    return frame(spark, "report_data", [
        {"Id": i, "TenantId": tenant, "ReportId": 10, "CreateDate": stamp, "Data": d} for i, d in enumerate(data)])


def test_quality_report_counts_unreadable_payloads(spark):
    # deliberately broken texts, made up for this test
    data = ["[1]", "[]", None, " ", '[{"Id":1},{"Id":', '[{"Id":1}]']
    tables = ledger(spark, report_data=[{"Id": i, "Data": d} for i, d in enumerate(data)])
    counts = {(r["TableName"], r["CheckName"]): r["Failing"] for r in input_quality_report(tables).collect()}
    assert counts["report_data", "bad_json"] == 4
    assert counts["map_entries", "bad_json"] == 0


def test_subtotals_have_account_zero(spark):
    # Id, AccountId, Symbol, Name, Description, IsNegative, ReportNode, Saldo
    rows = [(5, 1, "401", "a", "line", False, "/1/", 10), (5, 2, "402", "b", "line", False, "/1/", -4), (6, 1, "401", "a", "other", True, "/2/", 1)]
    positions = spark.createDataFrame(rows, "Id long, AccountId long, Symbol string, Name string, Description string, "
                                            "IsNegative boolean, ReportNode string, Saldo int")
    got = with_subtotals(positions, []).where("Symbol = ''").select("Id", "AccountId", "Name", "Saldo").collect()
    assert sorted(tuple(r) for r in got) == [(5, 0, "", 6), (6, 0, "", 1)]


def test_null_tenant_and_stamp_keep_their_items(spark):
    data = reports(spark, '[{"Id":1}]')
    for job in (P.settlement_reports_by_tenant, P.settlement_reports_all):
        [row] = job(data).collect()
        assert json.loads(row["Data"]) == [{"Id": 1}]


def test_null_account_has_one_mapping_change(spark):
    versions = frame(spark, "trial_balance_map_entries", [
        {"Id": i, "AccountId": None, "MapEntryId": i * 10, "CreateDate": STAMP + dt.timedelta(days=i)} for i in (1, 2)])
    got = mapping_changes_between(versions, STAMP + dt.timedelta(days=1), STAMP + dt.timedelta(days=3)).collect()
    assert [tuple(r) for r in got] == [(None, 1, 10, 2, 20)]


def test_statements_without_a_payment_date_have_vendors(spark):
    statements = frame(spark, "bank_statement_details", [{"BankStatementDetailId": i, "AccountNumber": "P1"} for i in (1, 2)])
    invoices = frame(spark, "dimensions_accountant", [{"BankStatementDetailId": i, "CreditorId": i} for i in (1, 2)])
    [row] = approx_distinct_counterparties(statements, invoices).collect()
    assert (row["Month"], row["Vendors"], row["Employees"], row["Statements"]) == (None, 2, 1, 2)
