"""Invariants over the real tables: shares, VAT split, subtotals, partitioning."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerspark.jobs import bank, thin_cap
from ledgerspark.operators.allocation import allocation_shares
from ledgerspark.sources.tables import LedgerTables


def test_shares_of_one_signed_statements_sum_to_one(spark, sf001):
    shares = allocation_shares(LedgerTables.from_path(spark, sf001).dimensions_controlling)
    per = (shares.filter(F.col("BankStatementDetailId").isNotNull() & F.col("Percentage").isNotNull())
           .groupBy("BankStatementDetailId")
           .agg(F.sum("Percentage").alias("s"), F.count(F.lit(1)).alias("n"),
                F.min(F.signum("PositionAmount")).alias("lo"),
                F.max(F.signum("PositionAmount")).alias("hi")))
    for r in per.filter("lo = hi").collect():
        assert abs(r["s"] - 1) <= r["n"] * D("1e-20")


def test_net_plus_vat_is_book_amount(spark, sf001):
    from ledgerspark.operators import postings as P
    from ledgerspark.plans.bank_postings import coded_pairs
    df = coded_pairs(LedgerTables.from_path(spark, sf001)).transform(P.with_amounts) \
        .transform(P.with_vat)
    checked = df.filter(F.col("PlatnosciKwotaKsiegi").isNotNull())
    assert checked.count() > 0
    assert checked.filter(F.col("Net") + F.col("VAT") != F.col("PlatnosciKwotaKsiegi")).count() == 0
    assert df.filter(F.col("Rate").isNull() & (F.col("VAT") != 0)).count() == 0


def test_subtotal_equals_sum_of_details(spark, sf001):
    rows = thin_cap.with_subtotals(spark, sf001)
    detail = rows.filter("Symbol <> ''").groupBy("Id").agg(F.sum("Saldo").alias("d"))
    sub = rows.filter("Symbol = ''").select("Id", F.col("Saldo").alias("s"))
    assert detail.join(sub, "Id").filter("d <> s").count() == 0


def test_result_does_not_depend_on_partitioning(spark, sf001):
    def rows():
        return sorted(tuple(str(x) for x in r) for r in bank.bank_postings(spark, sf001).collect())
    before = rows()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        after = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert before == after


def test_posting_documents_cover_every_posting_row(spark, sf001):
    docs = bank.posting_documents(spark, sf001)
    rows = bank.bank_postings(spark, sf001)
    assert docs.agg(F.sum("Rows")).first()[0] == rows.count()
    net = rows.select(F.sum(F.when(F.col("OpisAnalitycznyWymiar") == "wn", F.col("OpisAnalitycznyKwota"))
                            .otherwise(-F.col("OpisAnalitycznyKwota")))).first()[0]
    assert docs.agg(F.sum("Net")).first()[0] == net
    assert docs.groupBy("Klucz", "BankStatementDetailId").count().filter("count > 1").count() == 0


def test_salted_join_spreads_hot_statements_without_changing_rows(spark, sf001):
    from tests.compare import bag
    from ledgerspark.operators.allocation import document_totals, salted_position_join
    t = LedgerTables.from_path(spark, sf001)
    dc = t.dimensions_controlling.filter(F.col("BankStatementDetailId").isNotNull())
    totals = document_totals(dc)
    side = t.bank_statement_details.select("BankStatementDetailId", "OriginalCurrencyAmount")
    plain = side.join(dc, "BankStatementDetailId", "inner")
    salted = salted_position_join(side, dc, totals, bucket_rows=100)
    cols = plain.columns
    assert totals.filter("Positions > 100").count() >= 1
    assert bag(salted.select(*cols).collect()) == bag(plain.collect())
    left = salted_position_join(totals.select("BankStatementDetailId", "DocumentAmount"), dc, totals,
                                how="left", bucket_rows=100)
    assert left.count() == dc.count()
    # the hot statement's rows are spread over several partitions of the join
    hot_id = totals.orderBy(F.desc("Positions")).first()["BankStatementDetailId"]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # partitions as small as these would be put into one
    try:
        parts = (salted_position_join(side, dc, totals, bucket_rows=100).filter(F.col("BankStatementDetailId") == hot_id)
                 .select(F.spark_partition_id().alias("p")).distinct().count())
    finally:
        spark.conf.set(coalesce, "true")
    assert parts > 1


def test_positions_keep_their_bucket_in_any_row_order(spark, sf001):
    from tests.compare import bag
    from ledgerspark.operators.allocation import position_salt
    dc = LedgerTables.from_path(spark, sf001).dimensions_controlling

    def buckets(rows):
        return bag(rows.withColumn("b", position_salt(dc.columns, F.lit(7))).collect())
    assert buckets(dc.repartition(3)) == buckets(dc.repartition(5, "CostAccountId").sortWithinPartitions("ExpenseDate"))


def test_salted_join_is_planned_without_running_a_job(spark, sf001):
    from ledgerspark.operators.allocation import document_totals, salted_position_join
    t = LedgerTables.from_path(spark, sf001)
    statements, dc = t.bank_statement_details, t.dimensions_controlling
    spark.sparkContext.setJobGroup("planning", "planning")
    salted_position_join(statements, dc, document_totals(dc))
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("planning")) == []
