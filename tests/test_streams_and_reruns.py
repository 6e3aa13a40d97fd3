"""Streams equal their batch jobs and survive restarts; re-posting a window is idempotent."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerspark.jobs import bank
from ledgerspark.plans.incremental import postings_table, repost_window, store_postings
from ledgerspark.sources.tables import LedgerTables, TABLE_SCHEMAS
from ledgerspark.sources.versioned import VersionedTable
from ledgerspark.streaming.postings import start_postings_stream
from tests.compare import bag

OTHER_TABLES = [t for t in TABLE_SCHEMAS if t not in ("bank_statement_details", "report_data")]


def copy_tables(spark, src, dst, split_table=None, split_ids=None):
    """Copies the tables to ``dst``; ``split_table`` becomes a folder whose rows with
    ``Id``/statement id in ``split_ids`` are held back and returned for later."""
    tables = LedgerTables.from_path(spark, src)
    for name in TABLE_SCHEMAS:
        df = tables.table(name)
        if name != split_table:
            df.write.parquet(f"{dst}/{name}.parquet")
    held = None
    if split_table:
        key = "BankStatementDetailId" if split_table == "bank_statement_details" else "Id"
        df = tables.table(split_table)
        df.filter(~F.col(key).isin(split_ids)).write.parquet(f"{dst}/{split_table}.parquet")
        held = df.filter(F.col(key).isin(split_ids))
    return held


def test_postings_stream_restart_neither_loses_nor_repeats(spark, sf0001, tmp_path):
    folder, sink, ckpt = str(tmp_path / "t"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    ids = [r[0] for r in LedgerTables.from_path(spark, sf0001).bank_statement_details
           .select("BankStatementDetailId").orderBy("BankStatementDetailId").limit(50).collect()]
    held = copy_tables(spark, sf0001, folder, "bank_statement_details", ids)
    start_postings_stream(spark, folder, sink, ckpt).awaitTermination()
    first = postings_table(spark, sink).read().count()
    # the held-back statements arrive as a new file; the query restarts from its checkpoint
    held.write.mode("append").parquet(f"{folder}/bank_statement_details.parquet")
    start_postings_stream(spark, folder, sink, ckpt).awaitTermination()
    start_postings_stream(spark, folder, sink, ckpt).awaitTermination()
    streamed = postings_table(spark, sink).read()
    batch = bank.bank_postings(spark, folder)
    assert streamed.count() > first
    assert bag(streamed.collect()) == bag(batch.select(*streamed.columns).collect())


def test_reposting_a_window_replaces_exactly_its_statements(spark, sf0001, tmp_path):
    tables = LedgerTables.from_path(spark, sf0001)
    rows = bank.bank_postings(spark, sf0001)
    start, end = dt.datetime(2022, 1, 1), dt.datetime(2022, 7, 1)
    in_window = tables.bank_statement_details.filter(
        (F.col("PaymentDate") >= start) & (F.col("PaymentDate") < end)).select("BankStatementDetailId")
    # an earlier load: window rows are stale, one other statement's rows carry a marker
    stale = (rows.join(in_window.withColumn("w", F.lit(True)), "BankStatementDetailId", "left")
             .withColumn("Opis", F.when(F.col("w"), F.lit("stale"))
                         .when(F.col("BankStatementDetailId") % 3 == 0, F.lit("kept"))
                         .otherwise(F.col("Opis"))).drop("w").select(*rows.columns))
    root = str(tmp_path / "postings")
    before = store_postings(stale, root).folders()
    months = repost_window(tables, root, start, end)
    once, after = postings_table(spark, root).read(), postings_table(spark, root).folders()
    assert 0 < len(months) < len(before)
    assert {m: f for m, f in after.items() if m not in months} == {m: f for m, f in before.items() if m not in months}
    assert not set(before.values()) & {f for m, f in after.items() if m in months}
    repost_window(tables, root, start, end)
    twice = postings_table(spark, root).read()
    assert bag(once.collect()) == bag(twice.collect())
    assert once.filter(F.col("Opis") == "stale").count() == 0
    outside = stale.join(in_window, "BankStatementDetailId", "left_anti").select(*rows.columns)
    assert bag(once.join(in_window, "BankStatementDetailId", "left_anti").select(*rows.columns)
               .collect()) == bag(outside.collect())
    fresh = rows.join(in_window, "BankStatementDetailId", "left_semi").select(*rows.columns)
    assert bag(once.join(in_window, "BankStatementDetailId", "left_semi").select(*rows.columns)
               .collect()) == bag(fresh.collect())


def test_uncommitted_version_is_ignored(spark, tmp_path):
    root = str(tmp_path / "t")
    table = VersionedTable(spark, root)
    df = spark.createDataFrame([(1, D("1.00"))], "a int, b decimal(18,2)")
    assert table.commit(df) == 1
    # a run that stopped half way: a folder without the commit marker
    (tmp_path / "t" / "version=000002").mkdir()
    assert table.current_version() == 1
    assert table.commit(df.withColumn("a", F.lit(2))) == 3
    assert [r["a"] for r in table.read().collect()] == [2]
