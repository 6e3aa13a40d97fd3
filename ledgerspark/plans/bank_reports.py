"""Reports over bank statements and their postings.

All are aggregations over the posting rows or the statement pairs, written as
``groupBy`` with built-in aggregates so that Spark combines map-side before
the shuffle.  Approximate distinct counts and quantiles use HyperLogLog++ and
the Greenwald-Khanna sketch of ``percentile_approx``: both merge partial
sketches, so no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions.amounts import MONEY, prorate
from ledgerspark.functions.text import fold, text_is
from ledgerspark.operators.allocation import ID, document_totals, hot_statements, position_salt, salted_position_join
from ledgerspark.operators.postings import BUSINESS, POSTING_COLUMN_NAMES

c = F.col
TOTAL = T.DecimalType(28, 2)


def month_text(ts) -> F.Column:
    return F.date_format(ts, "yyyy-MM")


def vat_register_summary(postings: DataFrame) -> DataFrame:
    """Net and VAT of the purchase register per VAT month and rate."""
    return (postings.filter(c("NagEwidencjiVATElementyClass").isNotNull())
            .groupBy(month_text(c("WorkersEwidencjaVATNagEwidencjiVATDataZaewidencjonowania"))
                     .alias("VatMonth"),
                     fold(c("NagEwidencjiVATElementyDefinicjaStawkiKod")).alias("Rate"))
            .agg(F.sum("NagEwidencjiVATElementyNetto").cast(TOTAL).alias("Netto"),
                 F.sum("NagEwidencjiVATElementyVAT").cast(TOTAL).alias("VAT"),
                 F.count(F.lit(1)).alias("Rows")))


def posting_account_turnover(postings: DataFrame) -> DataFrame:
    """Posted amounts per ledger account, side and register month."""
    return (postings.groupBy(c("OpisAnalitycznySymbol").alias("Account"),
                             c("OpisAnalitycznyWymiar").alias("Side"),
                             month_text(c("DataEwidencji")).alias("Month"))
            .agg(F.sum("OpisAnalitycznyKwota").cast(TOTAL).alias("Amount"),
                 F.count(F.lit(1)).alias("Rows")))


def counterparty_spend(postings: DataFrame) -> DataFrame:
    """Debit minus credit posted amount per counterparty and document year."""
    kwota = c("OpisAnalitycznyKwota")
    wn = F.coalesce(F.sum(F.when(c("OpisAnalitycznyWymiar") == "wn", kwota)), F.lit(0))
    ma = F.coalesce(F.sum(F.when(c("OpisAnalitycznyWymiar") == "ma", kwota)), F.lit(0))
    return (postings.groupBy("PodmiotClass", "PodmiotKod",
                             F.year("DataDokumentu").cast("int").alias("Year"))
            .agg((wn - ma).cast(TOTAL).alias("Spend"), F.count(F.lit(1)).alias("Rows")))


def duplicate_posting_keys(postings: DataFrame) -> DataFrame:
    """Import keys carried by postings of more than one statement."""
    return (postings.groupBy("Klucz")
            .agg(F.count(F.lit(1)).alias("Rows"),
                 F.countDistinct(ID).alias("Statements"))
            .filter(c("Statements") > 1))


def fx_exposure_by_currency(pairs: DataFrame) -> DataFrame:
    """Foreign-currency payments and their book value per currency and month."""
    cur = F.upper(F.trim(c("PlatnosciKwotaWaluta")))
    agg = (pairs.withColumn("Currency", cur)
           .filter(c("Currency").isNotNull() & (c("Currency") != F.lit("PLN")))
           .groupBy("Currency", month_text(c("PaymentDate")).alias("Month"))
           .agg(F.sum("PlatnosciKwotaAmount").cast(TOTAL).alias("Amount"),
                F.sum("PlatnosciKwotaKsiegi").cast(TOTAL).alias("Book"),
                F.count(F.lit(1)).alias("Pairs")))
    rate = F.when(c("Amount") != 0, F.round(c("Book") / c("Amount"), 4))
    return agg.select("Currency", "Month", "Amount", "Book",
                      rate.cast(T.DecimalType(18, 4)).alias("Rate"), "Pairs")


def unallocated_statements(statements: DataFrame, controlling: DataFrame,
                           accountant: DataFrame, key_account: DataFrame) -> DataFrame:
    """Statements without any cost position, with flags for their other records."""
    allocated = controlling.select(ID).filter(c(ID).isNotNull()).distinct()
    with_da = accountant.select(ID).filter(c(ID).isNotNull()).distinct() \
                        .withColumn("HasAccountant", F.lit(True))
    with_dka = key_account.select("EnovaId").filter(c("EnovaId").isNotNull()).distinct() \
                          .withColumn("HasKeyAccount", F.lit(True))
    return (statements.join(allocated, on=ID, how="left_anti")
            .join(with_da, on=ID, how="left")
            .join(with_dka, on="EnovaId", how="left")
            .select(ID, "PaymentDate", "OriginalCurrencyAmount", "OriginalCurrency",
                    F.coalesce(c("HasAccountant"), F.lit(False)).alias("HasAccountant"),
                    F.coalesce(c("HasKeyAccount"), F.lit(False)).alias("HasKeyAccount")))


def allocation_rounding_residue(statements: DataFrame, controlling: DataFrame) -> DataFrame:
    """How far the independently rounded position amounts drift from the statement amount.

    Positions meet their statement through the salted join and the
    per-position amounts are summed with a ``groupBy`` (partial aggregation),
    so a statement with very many positions is spread over many tasks.
    """
    totals = document_totals(controlling)
    stmt = statements.select(ID, "OriginalCurrencyAmount")
    side = stmt.join(totals.select(ID, "DocumentAmount"), on=ID, how="inner")
    positions = salted_position_join(side, controlling.filter(c(ID).isNotNull()), totals)
    allocated = prorate(c("OriginalCurrencyAmount"), c("PositionAmount") / c("DocumentAmount"))
    per_stmt = (positions.groupBy(ID)
                .agg(F.count(F.lit(1)).alias("Positions"),
                     F.sum(allocated).cast(TOTAL).alias("Allocated")))
    return (per_stmt.join(stmt, on=ID, how="inner")
            .select(ID, "Positions", "OriginalCurrencyAmount", "Allocated",
                    (c("Allocated") - c("OriginalCurrencyAmount")).cast(TOTAL).alias("Residue")))


def approx_distinct_counterparties(statements: DataFrame, accountant: DataFrame,
                                   rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vendors and employees paid per payment month."""
    month = month_text(c("PaymentDate")).alias("Month")
    by_month = (statements.groupBy(month)
                .agg(F.approx_count_distinct("AccountNumber", rsd).alias("Employees"),
                     F.count(F.lit(1)).alias("Statements")))
    vendors = (accountant.select(ID, "CreditorId")
               .join(statements.select(ID, "PaymentDate"), on=ID, how="inner")
               .groupBy(month)
               .agg(F.approx_count_distinct("CreditorId", rsd).alias("Vendors")))
    return (by_month.alias("m").join(vendors.alias("v"), F.expr("m.Month <=> v.Month"), "left")
            .select("m.Month", F.coalesce(c("Vendors"), F.lit(0)).cast("bigint").alias("Vendors"),
                    c("Employees").cast("bigint").alias("Employees"), "Statements"))


def payment_amount_quantiles(statements: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 99th percentile of |payment amount| per original currency."""
    amount = F.abs(c("OriginalCurrencyAmount")).cast(MONEY)
    q = F.percentile_approx(amount, [0.25, 0.5, 0.75, 0.99], accuracy)
    return (statements.groupBy(F.upper(F.trim(c("OriginalCurrency"))).alias("Currency"))
            .agg(F.count(F.lit(1)).alias("Statements"), q.alias("q"))
            .select("Currency", "Statements",
                    *[c("q")[i].cast(MONEY).alias(n) for i, n in
                      enumerate(["Q25", "Q50", "Q75", "Q99"])]))


def posting_documents(postings: DataFrame) -> DataFrame:
    """Import documents: posting rows grouped by import key and statement.

    The target system merges rows sharing an import key into one document;
    this shows, per key and statement, how many rows it gets and their
    signed net (debit minus credit), VAT and gross totals, so an import can
    be reconciled before it is sent.
    """
    kwota = c("OpisAnalitycznyKwota")
    signed = F.when(c("OpisAnalitycznyWymiar") == "wn", kwota).otherwise(-kwota)
    return (postings.groupBy("Klucz", ID)
            .agg(F.count(F.lit(1)).alias("Rows"),
                 F.min("NumerDokumentu").alias("NumerDokumentu"),
                 F.min("PodmiotKod").alias("PodmiotKod"),
                 F.min("DataDokumentu").alias("DataDokumentu"),
                 F.sum(signed).cast(TOTAL).alias("Net"),
                 F.sum("NagEwidencjiVATElementyVAT").cast(TOTAL).alias("VAT"),
                 F.sum(signed + F.coalesce(c("NagEwidencjiVATElementyVAT"), F.lit(0))).cast(TOTAL).alias("Gross"),
                 F.count(F.when(c("NagEwidencjiVATElementyClass").isNotNull(), True))
                  .alias("VatRows")))


def position_total_mismatch(statements: DataFrame, controlling: DataFrame) -> DataFrame:
    """Statements whose cost positions do not add up to the amount they split.

    Positions normally split the statement's original amount; where their
    total differs (or is NULL), every pro-rata amount of the statement is
    scaled by the wrong base.  One row per existing statement with positions
    and a differing total.
    """
    totals = document_totals(controlling)
    return (statements.select(ID, "OriginalCurrencyAmount", "OriginalCurrency")
            .join(totals, on=ID, how="inner")
            .filter(~c("DocumentAmount").eqNullSafe(c("OriginalCurrencyAmount")))
            .select(ID, "OriginalCurrency", "OriginalCurrencyAmount", "DocumentAmount",
                    (c("DocumentAmount") - c("OriginalCurrencyAmount")).cast(TOTAL)
                    .alias("Difference"), "Positions"))


def invoice_number(text: F.Column) -> F.Column:
    """One form of an invoice number: lower case, anything between letters and digits becomes one slash."""
    return F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", "/"), F.lit("/"))


def duplicate_invoice_payments(statements: DataFrame, accountant: DataFrame) -> DataFrame:
    """Vendor invoices that at least two bank statements pay, instalments included."""
    paid = (accountant.select("CreditorId", invoice_number(c("DocumentNumber")).alias("Invoice"), ID)
            .filter(c("CreditorId").isNotNull() & (c("Invoice") != "")).distinct())
    return (paid.join(statements.select(ID, "Amount", "PaymentDate"), on=ID, how="inner")
            .groupBy("CreditorId", "Invoice")
            .agg(F.count(F.lit(1)).alias("Statements"), F.sum("Amount").cast("decimal(28,2)").alias("Paid"),
                 F.min("PaymentDate").alias("FirstPaymentDate"), F.max("PaymentDate").alias("LastPaymentDate"))
            .filter(c("Statements") >= 2))


def deferred_cost_schedule(routed: DataFrame) -> DataFrame:
    """Net cost that moves from each deferred account to each cost account, by month.

    Private expenses are booked against the employee, not on the deferred account.
    """
    return (routed.filter((c("Route") == "deferred") & text_is(c("ExpenditureType"), BUSINESS))
            .groupBy("DeferredAccount", "CostAccount", F.date_format("ExpenseDate", "yyyy-MM").alias("Month"))
            .agg(F.sum("Net").cast("decimal(28,2)").alias("Amount"), F.count(F.lit(1)).alias("Rows")))


def ledger_account_statement(postings: DataFrame) -> DataFrame:
    """What was booked on each ledger account per bank statement, with the running balance.

    One account may hold a large part of all postings, so its balance is not summed in one
    window: days are totalled first, a window over an account's days gives the balance each
    day begins with, and another runs within the day.
    """
    side = lambda name: F.sum(F.when(c("OpisAnalitycznyWymiar") == name, F.coalesce(c("OpisAnalitycznyKwota"), F.lit(0)))
                              .otherwise(0)).cast(TOTAL)
    rows = (postings.groupBy(c("OpisAnalitycznySymbol").alias("Account"), ID)
            .agg(F.min("DataEwidencji").alias("Date"), side("wn").alias("Debit"), side("ma").alias("Credit"))
            .withColumn("_day", F.to_date("Date")))
    change = F.sum(c("Debit") - c("Credit"))
    days = rows.groupBy("Account", "_day").agg(change.alias("_change"))
    before = Window.partitionBy("Account").orderBy(c("_day").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select(c("Account").alias("_account"), c("_day").alias("_on"), F.coalesce(F.sum("_change").over(before), F.lit(0)).alias("_opening"))
    within = (Window.partitionBy("Account", "_day").orderBy(c("Date").asc_nulls_last(), ID)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.join(opening, c("Account").eqNullSafe(c("_account")) & c("_day").eqNullSafe(c("_on")))
            .select("Account", ID, "Date", "Debit", "Credit", (c("_opening") + change.over(within)).cast("decimal(38,2)").alias("Balance")))


def posting_corrections(imported: DataFrame, current: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """The fewest rows to ``withdraw`` from what was imported, and to ``add``, to arrive at the current postings.

    Equal rows are counted on both sides, so a repeated row is corrected by its surplus
    only.  Rows are dealt by statement: those of one statement have most values in common, so
    they take about half the room when they travel together.  Only statements with very many
    positions are spread, by their rows' values.  ``totals`` has the ``Positions`` of each
    statement; without it the rows themselves are counted.
    """
    signed = (imported.select(*POSTING_COLUMN_NAMES, F.lit(-1).alias("_n"))
              .unionByName(current.select(*POSTING_COLUMN_NAMES, F.lit(1).alias("_n"))))
    if totals is None:
        totals = signed.groupBy(ID).agg(F.count(F.lit(1)).alias("Positions"))
    dealt = (signed.join(F.broadcast(hot_statements(totals)), on=ID, how="left")
             .withColumn("_salt", F.when(c("_buckets").isNotNull(), position_salt(POSTING_COLUMN_NAMES, c("_buckets"))).otherwise(0)))
    surplus = (dealt.repartition(ID, "_salt").groupBy(*POSTING_COLUMN_NAMES, "_salt")
               .agg(F.sum("_n").alias("_n")).filter(c("_n") != 0))
    return (surplus.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("_n"))))
            .select(F.when(c("_n") < 0, F.lit("withdraw")).otherwise(F.lit("add")).alias("Change"), *POSTING_COLUMN_NAMES))
