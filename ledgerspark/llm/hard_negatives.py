"""Mines hard negatives: rows of another label that are near an anchor, but not too near.

For each anchor, its *positives* are the nearest rows of its own label.  A negative suits a
positive if its score lies between two shares of the positive's score, so each positive
has a window of scores, and the windows of one anchor overlap.  They are answered together:

1. the upper limits of an anchor's windows split all scores into disjoint *slots*;
2. each block of rows keeps the best few of each slot, and so does the merge of blocks;
   nothing else leaves a block;
3. read downwards, the slots from one upper limit on hold the best negatives under that
   limit; those above the lower limit are the result.

Scores are inner products of vectors rounded down to whole numbers after scaling, so they
are exact and ties are real; ties go to the smaller id.

Odd input: rows with a null id or label, or whose vector is null, empty or holds null or
non-finite components, take no part; vectors are compared with those of their own length.
Rows with the anchor's id are neither its positives nor its negatives.  Other repeated rows
count each, while an anchor that is repeated is answered once.  Scores beyond the range of
a long are set to its limits.  A positive with a score below zero has an empty window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.blocks import matrix, meet, usable
from ledgerspark.llm.scratch import Scratch

SCALE = 256
LARGEST = (1 << 63) - 1


def whole_numbers(column: pa.ChunkedArray) -> np.ndarray:
    return np.floor(SCALE * matrix(column))


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers, in the narrowest type that holds them."""
    longest = lambda x: float(np.sqrt((x * x).sum(axis=1).max(initial=0)))
    most = longest(a) * longest(b)
    if most < 1 << 24:
        return a.astype(np.float32) @ b.astype(np.float32).T
    if most < 1 << 53:
        return a @ b.T
    exact = np.array([[int(v) for v in row] for row in a], object) @ np.array([[int(v) for v in row] for row in b], object).T
    return np.clip(exact, -LARGEST, LARGEST).astype(np.int64)


def best(found: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` places in ``found`` with the highest values, earlier places first among equals."""
    if len(found) > k:
        own = values[found]
        found = found[own >= np.partition(own, -k)[-k]]
    return found[np.argsort(-values[found], kind="stable")][:k]


def _rows(parts: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) if parts else np.zeros(0, np.int64) for c in (zip(*parts) if parts else names)]
    return pa.table({name: c.astype(np.int64) for name, c in zip(names, columns)})


def _in_slices(anchors: pa.Table, rows: pa.Table, names: list[str], choose) -> pa.Table:
    """Calls ``choose(anchor number, scores, ids)`` for each anchor; rows come by rising id."""
    parts: list[tuple] = []
    if anchors.num_rows and rows.num_rows:
        rows = rows.sort_by("vec_id")
        a, b = whole_numbers(anchors["vector"]), whole_numbers(rows["vector"])
        for at in range(0, len(a), 256):
            for i, line in enumerate(scores(a[at:at + 256], b), at):
                parts += choose(i, line, rows)
    return _rows(parts, names)


def _nearest_of_label(k: int):
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        keys, own = anchors["key"].to_numpy(), anchors["vec_id"].to_numpy()

        def choose(i, line, rows):
            ids = rows["vec_id"].to_numpy()
            at = best(np.flatnonzero(ids != own[i]), line, k)
            return [(np.full(len(at), keys[i]), ids[at], line[at])]

        return _in_slices(anchors, rows, ["key", "positive_id", "positive_score"], choose)

    return search


def _best_per_slot(k: int):
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        keys, own, labels = (anchors[c].to_numpy() for c in ("key", "vec_id", "label"))
        uppers, lowest = anchors["uppers"].to_pylist(), anchors["lowest"].to_numpy()

        def choose(i, line, rows):
            ids = rows["vec_id"].to_numpy()
            limits = np.array(uppers[i])  # falling
            fits = np.flatnonzero((rows["label"].to_numpy() != labels[i]) & (ids != own[i]) & (line <= limits[0]) & (line >= lowest[i]))
            slot = np.searchsorted(-limits, -line[fits], "right")  # how many limits are at or above the score
            out = []
            for s in np.unique(slot):
                at = best(fits[slot == s], line, k)
                out.append((np.full(len(at), keys[i]), np.full(len(at), s), ids[at], line[at]))
            return out

        return _in_slices(anchors, rows, ["key", "slot", "negative_id", "negative_score"], choose)

    return search


def _first(df: DataFrame, group: list[str], score: str, row_id: str, k: int) -> DataFrame:
    """The ``k`` rows of each group with the highest score; Spark keeps as many per group before it shuffles."""
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), row_id)
    return df.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   low: tuple[int, int] = (30, 100), high: tuple[int, int] = (90, 100)) -> DataFrame:
    """Per anchor and positive: ``rank`` from 1, ``negative_id`` and both scores.

    ``vectors`` and ``anchors`` have ``vec_id``, ``embedding`` and an integer ``label``.  A
    negative's score is at least ``low`` and at most ``high`` (fractions) of the positive's.
    """
    scratch = Scratch(vectors.sparkSession, "hard-negatives")

    def clean(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").alias("vector"))
        df = df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("vector") & (F.size("vector") > 0))
        return df.select("*", F.size("vector").alias("size"), F.xxhash64("vec_id", "label", "vector").alias("key"))

    rows, asked = clean(vectors), clean(anchors).dropDuplicates(["key"])
    near = meet(asked, rows, ["size", "label"], _nearest_of_label(positives),
                "key long, positive_id long, positive_score long")
    near = scratch.save(_first(near, ["key"], "positive_score", "positive_id", positives)
                        .withColumn("lower", F.ceil(F.col("positive_score").cast("decimal(38,0)") * low[0] / low[1]).cast("long"))
                        .withColumn("upper", F.floor(F.col("positive_score").cast("decimal(38,0)") * high[0] / high[1]).cast("long")))
    windows = near.where("lower <= upper").groupBy("key").agg(
        F.sort_array(F.collect_set("upper"), asc=False).alias("uppers"), F.min("lower").alias("lowest"))
    found = meet(asked.join(windows, "key"), rows, ["size"], _best_per_slot(negatives),
                 "key long, slot long, negative_id long, negative_score long")
    slots = (_first(found, ["key", "slot"], "negative_score", "negative_id", negatives)
             .groupBy("key").agg(F.array_sort(F.collect_list(F.struct((-F.col("negative_score")).alias("minus"), "negative_id"))).alias("falling")))
    inside = F.filter("falling", lambda n: (-n["minus"] <= F.col("upper")) & (-n["minus"] >= F.col("lower")))
    return (near.join(slots, "key").join(asked.select("key", F.col("vec_id").alias("anchor_id")), "key")
            .select("anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(inside, 1, negatives)).alias("rank", "one"))
            .select("anchor_id", "positive_id", (F.col("rank") + 1).alias("rank"), "one.negative_id", "positive_score",
                    (-F.col("one.minus")).alias("negative_score")))
