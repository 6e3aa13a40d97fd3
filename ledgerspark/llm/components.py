"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.scratch import Scratch


def connected(pairs: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node in ``pairs`` (a, b).

    Each turn links neighbours to the smallest node around them, larger ones first and
    smaller ones next (Kiveris et al., 2014); the depth of a group halves or better.
    """
    scratch = scratch or Scratch(pairs.sparkSession, "components")
    links, before = scratch.save(pairs.select("a", "b").distinct()), None
    while True:
        both = links.union(links.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        risen = both.where("b > a").join(least, "a").select(F.col("root").alias("a"), "b")
        # each node keeps its smallest neighbour and points the others there
        smallest = risen.groupBy("b").agg(F.min("a").alias("root"))
        fallen = (risen.join(smallest, "b").select(F.col("root").alias("a"), F.when(F.col("a") == F.col("root"), F.col("b")).otherwise(F.col("a")).alias("b"))
                  .where("a <> b").distinct())
        links, old = scratch.save(fallen), links
        scratch.drop(old)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root")).union(links.select("a", "a").distinct())
        before = now
