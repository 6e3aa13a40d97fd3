"""Settlement pipelines: merged report documents, item rows and item reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions.text import fold
from ledgerspark.operators import settlements as S

c = F.col
TOTAL = T.DecimalType(28, 2)


def source_items(report_data: DataFrame) -> DataFrame:
    """Items of the receivable, payable and advance reports, one row per element."""
    return S.explode_json_records(S.source_reports(report_data))


def settlement_rows(report_data: DataFrame) -> DataFrame:
    """Distinct items per tenant and stamp: the row form of the merged report."""
    return S.distinct_items(source_items(report_data), ["TenantId", "CreateDate"])


def distinct_records(report_data: DataFrame) -> DataFrame:
    """Distinct items per stamp, tenants sharing a stamp merged (as the merged report does)."""
    return S.distinct_items(source_items(report_data), ["CreateDate"])


def settlement_report(report_data: DataFrame, create_date) -> DataFrame:
    """Merged report 9 of one stamp: exactly one row, ``Data`` NULL when empty."""
    items = S.explode_json_records(S.report_snapshot(report_data, create_date))
    return S.settlement_documents(S.distinct_items(items, []), [])


def merged_reports(report_data: DataFrame, items: DataFrame, keys: list[str]) -> DataFrame:
    """Merged report document of every ``keys`` group that has source reports, with or without items.

    The groups join the items as rows of their own before documents are built, as a join
    with finished documents might broadcast them all.
    """
    groups = S.source_reports(report_data).select(*keys).distinct().withColumn("_item", F.lit(False))
    rows = items.withColumn("_item", F.lit(True)).unionByName(groups, allowMissingColumns=True)
    return S.settlement_documents(rows, keys, c("_item"))


def settlement_reports_all(report_data: DataFrame) -> DataFrame:
    """Merged report document of every stamp that has source reports."""
    return merged_reports(report_data, distinct_records(report_data), ["CreateDate"])


def settlement_reports_by_tenant(report_data: DataFrame) -> DataFrame:
    """Merged report document per tenant and stamp."""
    return merged_reports(report_data, settlement_rows(report_data), ["TenantId", "CreateDate"])


def settlement_cross_report_duplicates(report_data: DataFrame) -> DataFrame:
    """Items stored more than once, and items shared by several source reports."""
    keys = ["TenantId", "CreateDate"]
    per_item = (source_items(report_data)
                .groupBy(*keys, *S.item_key_columns())
                .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("ReportId").alias("r")))
    return (per_item.groupBy(*keys)
            .agg(F.sum("n").cast("bigint").alias("Items"),
                 F.count(F.lit(1)).alias("Distinct"),
                 F.count(F.when(c("r") >= 2, True)).alias("Shared")))


def settlement_open_by_counterparty(rows: DataFrame) -> DataFrame:
    """Open amounts per tenant, stamp and counterparty (counterparty text folded)."""
    return (rows.groupBy("TenantId", "CreateDate", fold(c("Kontrahent")).alias("_k"))
            .agg(F.min("Kontrahent").alias("Kontrahent"),
                 F.count(F.lit(1)).alias("Items"),
                 F.sum("DoRozliczeniaPLN").cast(TOTAL).alias("Outstanding"),
                 F.sum("Naleznosc").cast(TOTAL).alias("Receivable"),
                 F.sum("Zobowiazanie").cast(TOTAL).alias("Payable"))
            .drop("_k"))


#: Overdue buckets by days overdue (upper bounds inclusive); anything above is '90+'.
AGING_BUCKETS = [(0, "current"), (30, "1-30"), (60, "31-60"), (90, "61-90")]


def aging_bucket(days) -> F.Column:
    out = F.when(days.isNull(), F.lit("current"))
    for upper, label in AGING_BUCKETS:
        out = out.when(days <= upper, F.lit(label))
    return out.otherwise(F.lit("90+"))


def settlement_aging(rows: DataFrame) -> DataFrame:
    """Items and open amount per tenant, stamp and overdue bucket."""
    return (rows.groupBy("TenantId", "CreateDate", aging_bucket(c("Zwloka")).alias("Bucket"))
            .agg(F.count(F.lit(1)).alias("Items"),
                 F.sum("DoRozliczeniaPLN").cast(TOTAL).alias("Outstanding")))


def settlement_delay_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days overdue per tenant."""
    q = F.percentile_approx(c("Zwloka"), [0.5, 0.9, 0.99], accuracy)
    return (rows.filter(c("Zwloka").isNotNull()).groupBy("TenantId")
            .agg(F.count(F.lit(1)).alias("Items"), q.alias("q"))
            .select("TenantId", "Items", *[c("q")[i].cast("int").alias(n)
                                           for i, n in enumerate(["P50", "P90", "P99"])]))


IDENTITY = ["TypRozrachunku", "Numer", "Kontrahent"]


def settlement_snapshot_diff(rows: DataFrame) -> DataFrame:
    """Item identities added or removed between consecutive stamps of each tenant.

    Items without a stamp are not part of any sequence.

    The stamp sequence is computed on the (small) set of distinct stamps; the
    comparison itself is a pair of null-safe anti joins on the identity.
    """
    ids = (rows.groupBy("TenantId", "CreateDate", *[fold(c(k)).alias(f"_k_{k}") for k in IDENTITY])
           .agg(*[F.min(k).alias(k) for k in IDENTITY]))
    stamps = rows.select("TenantId", "CreateDate").filter(c("CreateDate").isNotNull()).distinct()
    w = Window.partitionBy("TenantId").orderBy("CreateDate")
    steps = (stamps.withColumn("PreviousCreateDate", F.lag("CreateDate").over(w))
             .filter(c("PreviousCreateDate").isNotNull()))
    keys = [f"_k_{k}" for k in IDENTITY]

    cur = ids.join(steps, on=["TenantId", "CreateDate"], how="inner")
    prev = ids.select("TenantId", c("CreateDate").alias("PreviousCreateDate"), *keys)
    cond = [cur["TenantId"] == prev["TenantId"],
            cur["PreviousCreateDate"] == prev["PreviousCreateDate"]] + \
           [cur[k].eqNullSafe(prev[k]) for k in keys]
    added = cur.join(prev, cond, "left_anti").select(
        "TenantId", "CreateDate", "PreviousCreateDate", F.lit("added").alias("Change"), *IDENTITY)

    old = ids.join(steps.withColumnRenamed("CreateDate", "_next")
                        .withColumnRenamed("PreviousCreateDate", "CreateDate"),
                   on=["TenantId", "CreateDate"], how="inner")
    new = ids.select("TenantId", c("CreateDate").alias("_next"), *keys)
    cond2 = [old["TenantId"] == new["TenantId"], old["_next"] == new["_next"]] + \
            [old[k].eqNullSafe(new[k]) for k in keys]
    removed = old.join(new, cond2, "left_anti").select(
        "TenantId", c("_next").alias("CreateDate"), c("CreateDate").alias("PreviousCreateDate"),
        F.lit("removed").alias("Change"), *IDENTITY)
    return added.unionByName(removed)


def settlement_item_history(report_data: DataFrame) -> DataFrame:
    """From when until when each item was open, and with what amount.

    A tenant's snapshots of one source report are a series, those without items included.
    An item is told by its type, number and counterparty.  Consecutive snapshots that hold
    it with the same open amount become one period, which ends at the series' next snapshot.

    The window over an item's snapshots sorts one row per snapshot; everything before it
    is aggregated, so neither a long report nor a frequent item gathers in one task.
    """
    series = ["TenantId", "ReportId"]
    reports = S.source_reports(report_data).filter(c("CreateDate").isNotNull())
    order = Window.partitionBy(*series).orderBy("CreateDate")
    stamps = (reports.select(*series, "CreateDate").distinct()
              .withColumn("_n", F.row_number().over(order)).withColumn("_next", F.lead("CreateDate").over(order)))
    items = S.distinct_items(S.explode_json_records(reports), [*series, "CreateDate"])
    open_amounts = (items.groupBy(*series, "CreateDate", *[fold(c(k)).alias(k) for k in IDENTITY])
                    .agg(F.sum("DoRozliczeniaPLN").cast(TOTAL).alias("Outstanding")))
    placed = open_amounts.alias("o").join(
        stamps.alias("s"), F.expr("o.TenantId <=> s.TenantId and o.ReportId = s.ReportId and o.CreateDate = s.CreateDate")
    ).select("o.*", "s._n", "s._next")
    item = [*series, *IDENTITY]
    along = Window.partitionBy(*item).orderBy("_n")
    goes_on = (F.lag("_n").over(along) == c("_n") - 1) & F.lag("Outstanding").over(along).eqNullSafe(c("Outstanding"))
    return (placed.withColumn("_new", F.when(goes_on, 0).otherwise(1))
            .withColumn("_run", F.sum("_new").over(along))
            .groupBy(*item, "_run")
            .agg(F.min("CreateDate").alias("ValidFrom"), F.max_by("_next", "_n").alias("ValidTo"), F.first("Outstanding").alias("Outstanding"))
            .select(*item, "ValidFrom", "ValidTo", "Outstanding"))
