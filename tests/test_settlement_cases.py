"""Hand-worked settlement merge: typed items, de-duplication, document order."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from ledgerspark.plans import settlements as P
from tests.builders import frame

STAMP = dt.datetime(2024, 1, 1, 10, 0, 0, 123456)


@pytest.fixture(scope="module")
def report_data(spark):
    rows = [
        (1, 7, 10, STAMP, '[{"Id":1,"Symbol":"B","Saldo":1.5},{"Id":2,"Symbol":"Z"}]'),
        (2, 7, 11, STAMP, '[{"Id":1,"Symbol":"B","Saldo":"1.50"},{"Id":1,"Symbol":"A"}]'),
        (3, 7, 12, STAMP, "[]"),
        (4, 7, 13, STAMP, '[{"Id":9}]'),
        (5, 8, 10, STAMP, '[{"Id":1,"Symbol":"b ","Saldo":1.5,"Opis":"a\\/b"}]'),
        (6, 8, 11, STAMP + dt.timedelta(seconds=5), None),
    ]
    return frame(spark, "report_data", [dict(zip(["Id", "TenantId", "ReportId", "CreateDate",
                                                   "Data"], r)) for r in rows])


def test_merged_document_of_one_stamp(report_data):
    [row] = P.settlement_report(report_data.filter("TenantId = 7"), STAMP).collect()
    assert row["ReportId"] == 9
    assert json.loads(row["Data"]) == [{"Symbol": "Z", "Id": 2}, {"Symbol": "A", "Id": 1},
                                       {"Symbol": "B", "Saldo": 1.5, "Id": 1}]


def test_stamp_without_reports_gives_one_null_document(report_data):
    rows = P.settlement_report(report_data, dt.datetime(2000, 1, 1)).collect()
    assert len(rows) == 1 and rows[0]["ReportId"] == 9 and rows[0]["Data"] is None


def test_tenants_sharing_a_stamp_are_merged_in_the_stamp_report(report_data):
    [row] = P.settlement_report(report_data, STAMP).collect()
    items = json.loads(row["Data"])
    # tenant 8's 'b ' equals tenant 7's 'B' ignoring case and trailing spaces
    # only when every other field matches; its Opis differs, so it stays
    assert len(items) == 4


def test_rows_per_tenant(report_data):
    rows = P.settlement_rows(report_data).collect()
    by_tenant = {}
    for r in rows:
        by_tenant.setdefault(r["TenantId"], []).append(r)
    assert len(by_tenant[7]) == 3
    assert [r["Opis"] for r in by_tenant[8]] == ["a/b"]
    assert by_tenant[8][0]["Saldo"] == D("1.50")


def test_documents_by_tenant_keep_tenants_apart(report_data):
    docs = {(r["TenantId"], r["CreateDate"]): r["Data"]
            for r in P.settlement_reports_by_tenant(report_data).collect()}
    assert len(json.loads(docs[(7, STAMP)])) == 3
    assert docs[(8, STAMP + dt.timedelta(seconds=5))] is None


def test_snapshot_diff(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 4, 1)
    rows = [
        (1, 1, 10, t1, '[{"TypRozrachunku":"N","Numer":"F/1","Kontrahent":"X"},'
                       '{"TypRozrachunku":"N","Numer":"F/2","Kontrahent":"X"}]'),
        (2, 1, 10, t2, '[{"TypRozrachunku":"n ","Numer":"f/1","Kontrahent":"x"},'
                       '{"TypRozrachunku":"N","Numer":"F/3","Kontrahent":null}]'),
    ]
    rd = frame(spark, "report_data", [dict(zip(["Id", "TenantId", "ReportId", "CreateDate", "Data"],
                                               r)) for r in rows])
    got = {(r["Change"], r["Numer"]) for r in P.settlement_snapshot_diff(P.settlement_rows(rd))
           .collect()}
    assert got == {("added", "F/3"), ("removed", "F/2")}
