"""Hand-worked thin-cap report: leaves, as-of mappings, roll-up, positions, document."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from ledgerspark.operators import report_tree as RT
from ledgerspark.plans.thin_cap import ThinCapRun, all_snapshots, one_snapshot
from tests.builders import ledger

S = dt.datetime(2024, 3, 31, 23, 59, 59, 123456)
LATER = dt.datetime(2024, 6, 30)


def mapping(node, side="TreeNodeDebitId", report=22):
    return json.dumps([{"ReportId": report, "Name": side, "Value": node}])


def tree():
    rows = [(1, "/", "Zestawienie", False), (336, "/1/", "Koszty finansowania dłużnego", True),
            (337, "/1/1/", "Prowizje", True), (338, "/1/2/", "Opłaty", True),
            (340, "/2/", "Przychody podatkowe", False), (202, "/3/", "Pozabilansowe", False)]
    return [{"Id": i, "ReportId": 22, "Node": n, "ReportNode": n, "Description": d,
             "IsNegative": neg} for i, n, d, neg in rows]


def accounts(tenant, base):
    rows = [(base + 0, "/1/", "751", "parent"), (base + 1, "/1/1/", "751-1", "A"),
            (base + 2, "/1/2/", "751-2", "B"), (base + 3, "/2/", "700", "C")]
    return [{"Id": i, "TenantId": tenant, "Node": n, "Symbol": s, "Name": nm,
             "Type": "Wynikowe" if tenant == 1 else "wynikowe "} for i, n, s, nm in rows]


@pytest.fixture(scope="module")
def tables(spark):
    amounts = {
        "A": '{"ObrotyWn":100.00,"ObrotyMa":0,"SaldoWn":100.00,"SaldoMa":0}',
        "B": '[{"SaldoWn":"50.00","SaldoMa":null}]',
        "C": '{"SaldoWn":0,"SaldoMa":70}',
    }
    return ledger(
        spark,
        tree_nodes=tree(),
        accounts=accounts(1, 100) + accounts(2, 200),
        trial_balance_map_entries=[
            {"Id": 1, "AccountId": 101, "MapEntryId": 11, "CreateDate": dt.datetime(2023, 1, 1)},
            {"Id": 2, "AccountId": 102, "MapEntryId": 11, "CreateDate": dt.datetime(2023, 1, 1)},
            {"Id": 3, "AccountId": 103, "MapEntryId": 13, "CreateDate": dt.datetime(2023, 1, 1)},
            # a future version must not apply at S
            {"Id": 9, "AccountId": 101, "MapEntryId": 14, "CreateDate": LATER},
            # tenant 2: the highest id wins even though it is dated earlier
            {"Id": 21, "AccountId": 201, "MapEntryId": 14, "CreateDate": dt.datetime(2023, 6, 1)},
            {"Id": 20, "AccountId": 201, "MapEntryId": 11, "CreateDate": dt.datetime(2023, 1, 1)},
        ],
        map_entries=[{"Id": 11, "Data": mapping(337)},
                     {"Id": 13, "Data": mapping(340, "TreeNodeCreditId")},
                     {"Id": 14, "Data": mapping(338)}],
        trial_balance_amounts=[
            {"AccountId": 101, "EnovaAmountId": 1, "CreateDate": S},
            {"AccountId": 102, "EnovaAmountId": 2, "CreateDate": S},
            {"AccountId": 103, "EnovaAmountId": 3, "CreateDate": S},
            # the parent account has a balance but is not a leaf
            {"AccountId": 100, "EnovaAmountId": 1, "CreateDate": S},
            # the same stamp for tenant 2, whose accounts share the paths
            {"AccountId": 201, "EnovaAmountId": 1, "CreateDate": S},
        ],
        enova_amounts=[{"Id": 1, "Data": amounts["A"]}, {"Id": 2, "Data": amounts["B"]},
                       {"Id": 3, "Data": amounts["C"]}],
    )


def report_rows(tables, tenant):
    run = ThinCapRun.single(tables, tenant, S)
    return [(r["Id"], r["Description"], r["Value"], r["Account"], r["Name"])
            for r in run.presented.orderBy("Node", "Account").collect()]


def test_report_of_tenant_one(tables):
    got = sorted(report_rows(tables, 1), key=lambda r: (r[0] or 0, r[3]))
    assert got == sorted([
        (2, "Koszty finansowania dłużnego", D("150.00"), "", ""),
        (11, "Prowizje", D("150.00"), "", ""),
        (12, "", D("100.00"), "751-1", "A"),
        (12, "", D("50.00"), "751-2", "B"),
        (9, "Opłaty", D("0.00"), "", ""),
        (38, "Przychody podatkowe", D("-140.00"), "", ""),
        (38, "Przychody podatkowe", D("-140.00"), "700", "C"),
    ], key=lambda r: (r[0] or 0, r[3]))


def test_tenants_with_equal_stamps_stay_apart(tables):
    got = {(r[0], r[3]): r[2] for r in report_rows(tables, 2)}
    # tenant 2 maps account 201 to 'Opłaty' (the higher version id), balance 100 negated
    assert got[(10, "751-1")] == D("100.00")
    assert got[(9, "")] == D("100.00")
    assert (12, "751-1") not in got


def test_all_snapshots_equal_single_runs(tables):
    run = ThinCapRun(tables, all_snapshots(tables))
    rows = run.presented.collect()
    assert {(r["TenantId"], r["CreateDate"]) for r in rows} == {(1, S), (2, S)}
    per_tenant = sorted((r["Id"] or 0, r["Account"], r["Value"]) for r in rows if r["TenantId"] == 1)
    single = sorted((r[0] or 0, r[3], r[2]) for r in report_rows(tables, 1))
    assert per_tenant == single


def test_document_order_and_members(tables):
    run = ThinCapRun.single(tables, 1, S)
    [doc] = RT.report_documents(run.presented.drop("TenantId", "CreateDate"), []).collect()
    items = json.loads(doc["Data"])
    assert doc["ReportId"] == 22
    assert [i.get("Id") for i in items] == [2, 11, 12, 12, 9, 38, 38]
    assert items[0] == {"Id": 2, "Description": "Koszty finansowania dłużnego", "Value": 150.0,
                        "Account": "", "Name": ""}


def test_empty_tree_gives_no_document(spark):
    tables = ledger(spark, tree_nodes=[{"Id": 202, "ReportId": 22, "Node": "/3/",
                                        "ReportNode": "/3/", "Description": "x"}])
    run = ThinCapRun.single(tables, 1, S)
    assert RT.report_documents(run.presented.drop("TenantId", "CreateDate"), []).count() == 0


def test_paths_compare_as_integers(spark):
    from pyspark.sql import functions as F
    from ledgerspark.functions import paths
    df = spark.createDataFrame([("/2/",), ("/10/",), ("/1/",), ("/1/10/",), ("/1/9/",), ("/",)],
                               "n string")
    order = [r[0] for r in df.orderBy(paths.sort_key(F.col("n"))).collect()]
    assert order == ["/", "/1/", "/1/9/", "/1/10/", "/2/", "/10/"]
    keys = df.select(paths.parent_key(F.col("n")).alias("p"), paths.path_key(F.col("n")).alias("k"))
    assert {tuple(r) for r in keys.collect()} >= {(None, "/"), ("/1/", "/1/10/"), ("/", "/10/")}


def test_optional_corrections(spark, tables):
    from ledgerspark.operators import trial_balance as TB
    versions = tables.trial_balance_map_entries
    default = {r["AccountId"]: r["Id"] for r in TB.mapping_as_of(versions, LATER).collect()}
    by_date = {r["AccountId"]: r["Id"] for r in TB.mapping_as_of(versions, LATER, True).collect()}
    assert default[201] == 21 and by_date[201] == 21
    assert default[101] == 9 and by_date[101] == 9
    run = ThinCapRun.single(tables, 1, S)
    plain = RT.rollup_report(run.filled, ["TenantId", "CreateDate"], multiply_top_lines=False)
    values = {(r["Id"], r["Symbol"]): r["SaldoCount"] for r in plain.collect()}
    assert values[(340, "700")] == D("-70")
