"""Approximate reports against brute-force exact answers, and the suggestion model."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from ledgerspark.jobs import bank
from ledgerspark.sources.tables import LedgerTables


def test_distinct_counterparty_estimates_within_five_percent(spark, sf001):
    got = {r["Month"]: r for r in bank.approx_distinct_counterparties(spark, sf001).collect()}
    t = LedgerTables.from_path(spark, sf001)
    st = t.bank_statement_details.withColumn("Month", F.date_format("PaymentDate", "yyyy-MM"))
    exact_emp = {r[0]: (r[1], r[2]) for r in st.groupBy("Month").agg(
        F.countDistinct("AccountNumber"), F.count(F.lit(1))).collect()}
    exact_vendor = {r[0]: r[1] for r in st.join(t.dimensions_accountant, "BankStatementDetailId")
                    .groupBy("Month").agg(F.countDistinct("CreditorId")).collect()}
    assert set(got) == set(exact_emp)
    for month, row in got.items():
        emp, n = exact_emp[month]
        assert row["Statements"] == n
        assert abs(row["Employees"] - emp) <= 0.05 * emp
        v = exact_vendor.get(month, 0)
        assert abs(row["Vendors"] - v) <= 0.05 * v


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return got in values and any(abs(r - q * n) <= max(0.01 * n, 1) for r in ranks)


def test_payment_quantiles_have_ranks_within_one_percent(spark, sf001):
    got = bank.payment_amount_quantiles(spark, sf001).collect()
    st = LedgerTables.from_path(spark, sf001).bank_statement_details
    for row in got:
        cur = row["Currency"]
        sel = st.filter(F.upper(F.trim("OriginalCurrency")).eqNullSafe(F.lit(cur)))
        values = [abs(r[0]) for r in sel.select("OriginalCurrencyAmount").collect() if r[0] is not None]
        assert row["Statements"] == sel.count()
        for q, name in [(0.25, "Q25"), (0.5, "Q50"), (0.75, "Q75"), (0.99, "Q99")]:
            assert _rank_ok(values, q, row[name]), (cur, name)
