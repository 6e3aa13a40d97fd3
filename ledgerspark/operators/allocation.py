"""Pro-rata allocation of a bank statement over its cost positions.

A statement's cost positions (``dimensions_controlling``) split its amount;
each position's share is its amount over the statement's position total.

Scale: one bulk payment may hold a large part of all positions.  Totals are
therefore computed with ``groupBy`` (map-side partial aggregation makes the hot
statement cheap) and joined back, rather than with a window, which would put
every position of the hot statement into one task.  The join back is an inner
or left join with the skewed side streamed, which adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID = "BankStatementDetailId"

#: Positions of one statement that a join task should get at most, roughly.
HOT_POSITIONS = 50_000
#: Only statements with more than one in so many of all positions are spread.
HOT_SHARE = 10_000


def document_totals(controlling: DataFrame) -> DataFrame:
    """Sum and count of positions per non-NULL statement id.

    ``DocumentAmount`` is ``decimal(28,2)`` and NULL when every amount is NULL;
    ``Positions`` counts rows, repeated rows included.
    """
    return (controlling.filter(F.col(ID).isNotNull())
            .groupBy(ID)
            .agg(F.sum("PositionAmount").alias("DocumentAmount"),
                 F.count(F.lit(1)).alias("Positions")))


def with_share(positions: DataFrame, null_on_zero_total: bool = False) -> DataFrame:
    """Adds ``Percentage = PositionAmount / DocumentAmount`` (``decimal(38,20)``).

    A zero total raises a division error (ANSI), as in the source system;
    ``null_on_zero_total=True`` gives a NULL share (the whole amount) instead.
    """
    share = (F.try_divide(F.col("PositionAmount"), F.col("DocumentAmount")) if null_on_zero_total
             else F.col("PositionAmount") / F.col("DocumentAmount"))
    return positions.withColumn("Percentage", share)


def allocation_shares(controlling: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Every position row with its statement total and its share of it.

    Rows with a NULL statement id keep a NULL total and share.
    """
    if totals is None:
        totals = document_totals(controlling)
    keyed = controlling.filter(F.col(ID).isNotNull())
    joined = salted_position_join(totals.select(ID, "DocumentAmount"), keyed, totals, how="left")
    orphans = controlling.filter(F.col(ID).isNull()).withColumn(
        "DocumentAmount", F.lit(None).cast("decimal(28,2)"))
    return with_share(joined.unionByName(orphans, allowMissingColumns=True)).select(
        ID, "PositionAmount", "DocumentAmount", "Percentage")


def hot_statements(totals: DataFrame, bucket_rows: int = HOT_POSITIONS) -> DataFrame:
    """Statements to spread over several buckets, with their number of buckets.

    Each holds more than ``bucket_rows`` positions and more than one in
    ``HOT_SHARE`` of all positions, so there are fewer than ``HOT_SHARE``.
    """
    everything = totals.agg(F.sum("Positions")).scalar()
    return (totals.filter((F.col("Positions") > bucket_rows)
                          & (F.col("Positions") * HOT_SHARE > everything))
            .select(ID, F.ceil(F.col("Positions") / bucket_rows).cast("bigint").alias("_buckets")))


def position_salt(columns: list[str], buckets: Column) -> Column:
    """Bucket of a position, from its own values: a recomputed row gets the same one."""
    return F.pmod(F.xxhash64(*columns), buckets)


def dealt_positions(positions: DataFrame, hot: DataFrame) -> DataFrame:
    """Positions with their bucket ``_salt``; only those of hot statements are spread.

    A bulk payment often repeats one position, so equal rows are counted first and dealt
    by their number as well: they spread like different ones, and none moves in a rerun.
    """
    rest = positions.join(hot, on=ID, how="left_anti").withColumn("_salt", F.lit(0).cast("bigint"))
    spread = (positions.join(hot, on=ID, how="inner").groupBy(*positions.columns, "_buckets").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_nth", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))))
              .withColumn("_salt", position_salt([*positions.columns, "_nth"], F.col("_buckets"))))
    return rest.unionByName(spread.select(*positions.columns, "_salt"))


def salted_position_join(statement_side: DataFrame, positions: DataFrame, totals: DataFrame,
                         how: str = "inner", bucket_rows: int = HOT_POSITIONS) -> DataFrame:
    """Joins statement-level rows with position rows on the statement id.

    Positions of a hot statement are dealt over buckets of about
    ``bucket_rows`` by a hash (see :func:`dealt_positions`), and that statement's rows on
    the other side are replicated once per bucket; all other statements keep
    bucket 0.  The join on (id, bucket) therefore splits a statement holding a
    large share of all positions over many tasks while leaving the rest
    hash-partitioned by id as before.  The hash does not depend on row order,
    so a retried task deals its rows as the first attempt did.

    ``how`` is ``inner`` or ``left`` with the positions on the left (every
    position finds its bucket among the replicated statement rows).
    """
    hot = F.broadcast(hot_statements(totals, bucket_rows))
    replicas = F.sequence(F.lit(0).cast("bigint"), F.coalesce(F.col("_buckets"), F.lit(1)) - 1)
    pos = dealt_positions(positions, hot)
    side = (statement_side.join(hot, on=ID, how="left")
            .withColumn("_salt", F.explode(replicas)).drop("_buckets"))
    if how == "left":
        return pos.join(side, on=[ID, "_salt"], how="left").drop("_salt")
    return side.join(pos, on=[ID, "_salt"], how="inner").drop("_salt")
