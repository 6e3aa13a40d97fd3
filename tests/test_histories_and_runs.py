"""Item histories, import files, runs with a quarantine and other jobs that keep tables, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from ledgerspark.jobs import bank
from ledgerspark.operators.allocation import ID, dealt_positions
from ledgerspark.operators.postings import POSTING_COLUMN_NAMES, POSTING_SCHEMA
from ledgerspark.plans import bank_reports as R
from ledgerspark.plans.bank_postings import posting_rows
from ledgerspark.plans.posting_files import read_posting_files, write_posting_files
from ledgerspark.plans.posting_run import post_with_quarantine
from ledgerspark.plans.settlements import settlement_item_history
from ledgerspark.plans.thin_cap import (ThinCapRun, all_snapshots, latest_snapshots, mapping_proposals, position_values,
                                        repaired_snapshots, thin_cap_restatement)
from ledgerspark.sources.partitioned import PartitionedTable
from ledgerspark.sources.tables import LedgerTables
from ledgerspark.sources.versioned import VersionedTable
from tests.builders import D, code, frame, ledger
from tests.compare import bag

day = lambda n: dt.datetime(2024, 1, n)


# --------------------------------------------------------------------------- item history

def test_history_of_one_item(spark):
    item = lambda amount: json.dumps([{"Numer": "FV 1 ", "DoRozliczeniaPLN": amount}, {"Numer": "fv 1", "DoRozliczeniaPLN": amount}])
    data = [(1, 10), (2, 10), (3, None), (4, 10), (5, 7), (6, 7)]
    rows = [{"Id": n, "TenantId": 1, "ReportId": 10, "CreateDate": day(n), "Data": item(a) if a else "[]"} for n, a in data]
    rows.append({"Id": 9, "TenantId": 1, "ReportId": 11, "CreateDate": day(7), "Data": "[]"})  # another series
    got = settlement_item_history(frame(spark, "report_data", rows)).select("Numer", "ValidFrom", "ValidTo", "Outstanding").collect()
    # both spellings are one item and equal, so its amount counts once
    assert sorted(map(tuple, got)) == [("fv 1", day(1), day(3), D(10)), ("fv 1", day(4), day(5), D(10)), ("fv 1", day(5), None, D(7))]


# --------------------------------------------------------------------------- postings

@pytest.fixture(scope="module")
def tables(spark):
    statement = lambda i, **more: {"BankStatementDetailId": i, "EnovaId": i, "OriginalCurrencyAmount": D(100), "OriginalCurrency": "PLN", "Amount": D(100),
                                   "PaymentDate": day(i), "Description": f"payment {i}", "AccountNumber": "P1", **more}
    position = lambda i, amount, **more: {"BankStatementDetailId": i, "CostAccountId": 10, "PositionAmount": None if amount is None else D(amount), **more}
    return ledger(
        spark,
        bank_statement_details=[statement(1, Description="zażółć \"quoted\"; \\N\r\n second\tline "), statement(2), statement(3, OriginalCurrencyAmount=D(0)),
                                statement(4, Description=""), statement(5, PaymentDate=dt.datetime(2024, 3, 1, 12, 30, 15, 123456)),
                                statement(6, PaymentDate=None, Description=None), statement(7, OriginalCurrencyAmount=D(0))],
        dimensions_controlling=[position(1, 60), position(1, 40), position(2, 10), position(2, -10), position(4, 1), position(99, 0),
                                position(5, 3, DeferredAccountId=20, ExpenseDate=dt.datetime(2024, 5, 2)),
                                position(5, 1, DeferredAccountId=20), position(2, None)],
        dimensions_accountant=[{"DimensionAccountantId": 1, "BankStatementDetailId": 7, "ExchangeRate": D("4.0")}],
        dimensions_key_account=[{"EnovaId": 5, "ExpenditureTypeId": 1}],
        ledger_codes=[code("CostAccounts", 10, number="402-01"), code("DeferredAccounts", 20, number="640"), code("ExpenditureTypes", 1, name="Sluzbowy ")])


def test_statements_that_cannot_be_posted_are_set_aside(spark, tables, tmp_path):
    root = str(tmp_path / "run")
    got = {r[0]: (r[1], r[2]) for r in post_with_quarantine(tables, root).collect()}
    assert got == {1: ("posted", 2), 2: ("zero_total", 0), 3: ("zero_payment", 0), 4: ("posted", 1), 5: ("posted", 2), 6: ("posted", 1), 7: ("posted", 1)}
    good = tables.with_table("bank_statement_details", tables.bank_statement_details.where("BankStatementDetailId not in (2, 3)"))
    stored = spark.read.parquet(VersionedTable(spark, root).current_path("postings"))
    assert bag(stored.collect()) == bag(posting_rows(good).collect())
    with pytest.raises(Exception, match="(?i)divi"):
        posting_rows(tables).collect()


def good_rows(tables):
    return posting_rows(tables.with_table("bank_statement_details", tables.bank_statement_details.where("BankStatementDetailId not in (2, 3)")))


def test_import_files(spark, tables, tmp_path):
    root = str(tmp_path / "files")
    write_posting_files(good_rows(tables).withColumn("DataEwidencji", F.lit(day(1)).cast("timestamp_ntz")), root)
    rows = good_rows(tables).withColumn("DataEwidencji", F.expr("case when BankStatementDetailId < 5 then DataWplywu when BankStatementDetailId = 5 then timestamp_ntz'2024-03-01 12:30:15.123456' end"))
    rows = spark.createDataFrame([*rows.collect()] * 3, rows.schema).repartition(5)
    write_posting_files(rows, root)
    back = read_posting_files(spark, root)
    assert bag(back.select(*POSTING_COLUMN_NAMES).collect()) == bag(rows.collect())
    assert {r[0] for r in back.select("Month").collect()} == {"2024-01", "2024-03", None}
    folder = VersionedTable(spark, root).current_path("files")
    files = spark.read.text(folder).select(F.input_file_name().alias("f"), "Month").distinct()
    assert files.count() == 3 and files.select("Month").distinct().count() == 3
    parts = [*Path(folder).glob("Month=*/part-*.json.gz")]
    assert len(parts) == 3
    for part in parts:
        ids = [json.loads(line)["BankStatementDetailId"] for line in gzip.decompress(part.read_bytes()).decode("utf-8").splitlines()]
        assert ids == sorted(ids)
    # a run that fails leaves the files of the run before
    with pytest.raises(Exception, match="(?i)divi"):
        write_posting_files(posting_rows(tables), root)
    assert VersionedTable(spark, root).current_path("files") == folder


def test_deferred_costs_by_month(tables, monkeypatch):
    monkeypatch.setattr(bank, "_tables", lambda spark, folder: tables)
    with pytest.raises(ZeroDivisionError, match="statement 2"):
        bank.deferred_cost_schedule(tables.spark, "")
    good = tables.with_table("bank_statement_details", tables.bank_statement_details.where("BankStatementDetailId <> 2"))
    monkeypatch.setattr(bank, "_tables", lambda spark, folder: good)
    got = bank.deferred_cost_schedule(tables.spark, "").collect()
    # a payment of 100.00 without VAT, split 3 to 1
    assert sorted(map(tuple, got), key=str) == [("640", "402-01", "2024-05", D("75.00"), 1), ("640", "402-01", None, D("25.00"), 1)]


def test_invoices_paid_twice(spark):
    record = lambda i, statement, number, creditor=7: {"DimensionAccountantId": i, "BankStatementDetailId": statement, "CreditorId": creditor, "DocumentNumber": number}
    accountant = frame(spark, "dimensions_accountant", [
        record(1, 1, "FV 2023-001"), record(2, 2, "fv/2023/001 "), record(3, 2, "FV 2023 001"), record(4, 3, "FV/1/12"), record(5, 4, "FV/11/2"),
        record(6, 3, " - "), record(7, 4, None), record(8, 5, "FV 2023-001", creditor=8), record(9, 99, "FV/1/12"), record(10, 5, "Ż٣"), record(11, 1, "(ż٣)")])
    statements = frame(spark, "bank_statement_details", [{"BankStatementDetailId": i, "Amount": a, "PaymentDate": day(i)} for i, a in
                                                        ((1, D(10)), (2, D(-4)), (3, D(1)), (4, D(1)), (5, None))])
    got = R.duplicate_invoice_payments(statements, accountant).collect()
    assert sorted(map(tuple, got)) == [(7, "fv/2023/001", 2, D(6), day(1), day(2)), (7, "ż٣", 2, D(10), day(1), day(5))]


def test_partitions_are_replaced_as_a_whole_or_not_at_all(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "n int, part string")
    table = PartitionedTable(spark, str(tmp_path / "t"), df.schema)
    assert table.read().count() == 0
    table.replace(df, F.col("part"), ["a", "b", "none"])
    before = table.folders()
    with pytest.raises(ValueError):
        table.replace(df, F.col("part"), ["a"])
    assert table.folders() == before
    table.replace(df.where("n = 9"), F.col("part"), ["b"])
    assert table.folders() == {k: v for k, v in before.items() if k != "b"}
    assert sorted(r.n for r in table.read().collect()) == [1, 3]


# --------------------------------------------------------------------------- thin cap

def test_newest_mappings_restate_past_reports(spark, sf0001):
    t = LedgerTables.from_path(spark, sf0001)
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in thin_cap_restatement(t).collect()}
    run = ThinCapRun(t, all_snapshots(t), every_snapshot=True)
    assert {k: v[0] for k, v in rows.items()} == {tuple(r)[:3]: r[3] for r in position_values(run.presented).collect()}
    assert all(d == restated - value for value, restated, d in rows.values()) and any(v[2] for v in rows.values())
    # with every version dated before the first snapshot, the newest mapping was in force all along
    early = t.with_table("trial_balance_map_entries", t.trial_balance_map_entries.withColumn("CreateDate", F.lit(dt.datetime(2000, 1, 1)).cast("timestamp_ntz")))
    forced = {tuple(r)[:3]: r[3] for r in position_values(ThinCapRun(early, all_snapshots(t), every_snapshot=True).presented).collect()}
    assert {k: v[1] for k, v in rows.items()} == forced


def test_latest_snapshot_of_each_tenant(spark):
    t = ledger(spark, accounts=[{"Id": i, "TenantId": i} for i in (1, 2, 3)],
               trial_balance_amounts=[{"AccountId": i, "CreateDate": day(d)} for i, d in ((1, 1), (1, 5), (1, 9), (2, 4), (3, 6))])
    assert sorted(map(tuple, latest_snapshots(t, day(5)).collect())) == [(1, day(5)), (2, day(4))]


def test_late_imports_return_to_their_snapshot(spark):
    at = lambda minute, second=0: dt.datetime(2024, 1, 1, 0, minute, second)
    amounts = [(1, 10, at(0)), (1, 11, at(0, 40)), (2, 20, at(0)), (2, 20, at(0)), (3, 30, at(1, 40)), (1, 12, at(2, 41)), (4, 40, at(0, 59)),
               (9, 90, at(0)), (5, 50, at(0)), (1, 13, None)]
    t = ledger(spark, accounts=[{"Id": i, "TenantId": 1} for i in (1, 2, 3)] + [{"Id": 4, "TenantId": 2}, {"Id": 5}],
               trial_balance_amounts=[{"AccountId": a, "EnovaAmountId": e, "CreateDate": d} for a, e, d in amounts])
    got = sorted(map(tuple, repaired_snapshots(t).collect()))
    assert got == sorted([(1, at(0), 1, 11, at(0, 40)), (1, at(0), 2, 20, at(0)), (1, at(0), 2, 20, at(0)), (1, at(0), 3, 30, at(1, 40)),
                          (1, at(2, 41), 1, 12, at(2, 41)), (2, at(0, 59), 4, 40, at(0, 59))])


def test_unmapped_accounts_get_proposals(spark):
    line = lambda node: json.dumps([{"ReportId": 22, "Name": "TreeNodeDebitId", "Value": node}])
    accounts = [(1, 1, "751-1"), (2, 2, "751-1 "), (3, 3, "751-1"), (4, 4, "751-1"), (5, 1, "751-1"), (6, 1, "900"), (7, 2, None), (8, None, "751-1")]
    t = ledger(spark, accounts=[{"Id": i, "TenantId": tenant, "Symbol": s, "Type": "Wynikowe", "Node": f"/{i}/"} for i, tenant, s in accounts],
               map_entries=[{"Id": 1, "Data": line(301)}, {"Id": 2, "Data": line(302)}],
               trial_balance_map_entries=[{"Id": i, "AccountId": a, "MapEntryId": m, "CreateDate": day(1)} for i, a, m in ((1, 2, 1), (2, 3, 1), (3, 4, 2), (4, 5, 2), (5, 8, 2))])
    got = sorted(map(tuple, mapping_proposals(t, day(2)).collect()), key=str)
    # account 1 has peers at tenants 2, 3 and 4; account 5 is its own tenant's
    assert got == sorted([(1, 1, "751-1", "Wn", 301, 2, 1), (1, 1, "751-1", "Wn", 302, 1, 2), (1, 6, "900", None, None, 0, None), (2, 7, None, None, None, 0, None)], key=str)


def test_account_statement_runs_through_all_days(spark, tables):
    row = lambda i, account, side, amount, date: {"BankStatementDetailId": i, "OpisAnalitycznySymbol": account, "OpisAnalitycznyWymiar": side,
                                                  "OpisAnalitycznyKwota": amount, "DataEwidencji": date}
    rng = random.Random(3)
    dates = {i: rng.choice([None, day(1), day(1) + dt.timedelta(hours=5), day(2), day(9)]) for i in range(40)}
    rows = [row(i, rng.choice(["a", "b", None]), rng.choice(["wn", "ma"]), rng.choice([None, D(1), D("2.50")]), dates[i]) for i in list(range(40)) * 3]
    df = spark.createDataFrame([tuple(r.get(f) for f in POSTING_COLUMN_NAMES) for r in rows], POSTING_SCHEMA)
    expected = []
    for account in ("a", "b", None):
        balance = D(0)
        own = [r for r in rows if r["OpisAnalitycznySymbol"] == account]
        for i in sorted({r["BankStatementDetailId"] for r in own}, key=lambda i: (dates[i] is None, dates[i] or day(1), i)):
            debit, credit = (sum((r["OpisAnalitycznyKwota"] or D(0) for r in own if r["BankStatementDetailId"] == i and r["OpisAnalitycznyWymiar"] == s), D(0)) for s in ("wn", "ma"))
            balance += debit - credit
            expected.append((account, i, dates[i], debit, credit, balance))
    assert sorted(map(tuple, R.ledger_account_statement(df).collect()), key=str) == sorted(((*r[:3], *(x.quantize(D("0.01")) for x in r[3:])) for r in expected), key=str)


def test_corrections_turn_the_import_into_the_current_rows(spark, tables):
    now = good_rows(tables)
    early = spark.createDataFrame([r for r in now.collect() if r["BankStatementDetailId"] != 1] * 2, now.schema)
    changes = R.posting_corrections(early, now)
    counts = {(r["BankStatementDetailId"], r["Change"]): r["count"] for r in changes.groupBy("BankStatementDetailId", "Change").count().collect()}
    assert counts == {(1, "add"): 2, (4, "withdraw"): 1, (5, "withdraw"): 2, (6, "withdraw"): 1, (7, "withdraw"): 1}
    assert R.posting_corrections(now, now).count() == 0


def test_corrections_keep_rows_of_a_statement_together(spark, tables):
    now = good_rows(tables)
    early = now.filter(f"{ID} <> 1").unionByName(now.filter(f"{ID} = 5"))
    totals = spark.createDataFrame([(1, 1_000_000), (5, 400_000), (6, 1)], f"{ID} long, Positions long")
    changes = R.posting_corrections(early, now, totals)
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(BankStatementDetailId#\d+L, _salt", plan) and "hashpartitioning(Class" not in plan
    # rows of statements 1 and 5 are spread, and equal ones still meet
    assert sorted(map(tuple, changes.collect()), key=str) == sorted(map(tuple, R.posting_corrections(early, now).collect()), key=str)
    assert {(r[ID], r["Change"]) for r in changes.collect()} == {(1, "add"), (5, "withdraw")}


def test_equal_positions_of_a_bulk_payment_are_spread(spark):
    positions = spark.createDataFrame([(1, 5)] * 1000 + [(2, 5)], f"{ID} long, PositionAmount int")
    dealt = dealt_positions(positions, spark.createDataFrame([(1, 4)], f"{ID} long, _buckets long")).groupBy(ID, "_salt").count().collect()
    assert sum(r["count"] for r in dealt) == 1001
    assert len(dealt) == 5 and max(r["count"] for r in dealt) < 350
