"""Near-duplicate vectors: links between all vectors of one label whose cosine reaches a bound.

Vectors are brought to length one and turned so that the coordinates with the largest
spread come first (principal components).  Then:

1. equal vectors form one *class*, so copies cost nothing later;
2. the first coordinate of two linked vectors differs by no more than their distance, so
   classes are sorted into strips of that width, and only the same or the next strip is met;
3. strips are dealt into tiles of bounded size, and tiles are compared in pairs.  Leading
   coordinates are multiplied first; what the others can still add is at most the product
   of the lengths of both remainders, and a pair is given up once that cannot reach the
   bound.  Pairs close to the bound are computed again from the given vectors in doubles;
4. a tile reports how many vectors each class is linked with and one link that holds its
   group together, never all pairs; the links of all tiles are joined to components.

Every pair is either compared or ruled out by a bound; the turn is fitted on a sample of
``SAMPLE`` vectors and only decides how early pairs are given up.

Odd input: vectors without id or label, or that are null, zero or hold null or non-finite
components link with nothing and are kept; vectors are compared with those of their own
length.  Rows that repeat a vector are linked like any others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.blocks import block_counts, matrix, usable
from ledgerspark.llm.components import connected
from ledgerspark.llm.scratch import Scratch
from ledgerspark.operators.joins import broadcast_if_small

TILE, SAMPLE, STEP = 8_192, 10_000, 16
#: Single-precision results this close to the bound are computed again.
DOUBT = 1e-4


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows brought to length one; scaling first keeps very long and very short ones exact."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def turn(vectors: np.ndarray) -> np.ndarray:
    """The rotation onto principal components, largest spread first."""
    return np.linalg.eigh(np.cov(vectors.T, ddof=0).reshape(vectors.shape[1], -1))[1][:, ::-1]


def linked_pairs(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` and the inner product of pairs that reach ``least``, but for rounding."""
    bound, size = np.float32(least - DOUBT), a.shape[1]
    rest = lambda x, at: np.linalg.norm(x[:, at:], axis=1)
    total = np.zeros((len(a), len(b)), np.float32)
    for at in range(0, size, STEP):
        total += a[:, at:at + STEP] @ b[:, at:at + STEP].T
        alive = total + rest(a, at + STEP)[:, None] * rest(b, at + STEP)[None, :] >= bound
        i, j = np.nonzero(alive)
        if len(i) * 20 < alive.size:  # few are left: go on with these alone
            break
    total, at = total[i, j], at + STEP
    while at < size and len(i):
        total = total + np.einsum("ij,ij->i", a[i, at:at + STEP], b[j, at:at + STEP])
        at += STEP
        left = total + rest(a, at)[i] * rest(b, at)[j] >= bound
        i, j, total = i[left], j[left], total[left]
    return i, j, total


def join_sets(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root`` (the smallest member of each place's set) after joining the sets of each pair."""
    while len(i):
        x, y = root[i], root[j]
        apart = x != y
        i, j, x, y = i[apart], j[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (further := root[root]).tobytes() != root.tobytes():
            root = further
    return root


def _compare(turns: dict[int, np.ndarray], least: float):
    """Links within one tile, or between two: per class the vectors it is linked with and its group's first class."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("second", "ascending"), ("node", "ascending")])
        vectors, counts = matrix(table["vector"]), table["n"].to_numpy()
        exact = unit(vectors)
        turned = (exact @ turns[vectors.shape[1]] if vectors.shape[1] in turns else exact).astype(np.float32)
        first = int((~table["second"].to_numpy(zero_copy_only=False)).sum())
        one = table["alone"][0].as_py()
        left, right = (len(turned), 0) if one else (first, first)
        links, root = np.zeros(len(turned), np.int64), np.arange(len(turned))
        for at in range(0, left, 256):
            i, j, product = linked_pairs(turned[at:min(at + 256, left)], turned[right:], least)
            i, j = i + at, j + right
            keep = i < j
            i, j, product = i[keep], j[keep], product[keep]
            doubtful = np.flatnonzero(np.abs(product - least) <= 2 * DOUBT)
            good = np.ones(len(i), bool)
            good[doubtful] = np.einsum("ij,ij->i", exact[i[doubtful]], exact[j[doubtful]]) >= least
            i, j = i[good], j[good]
            links += np.bincount(i, counts[j], len(links)).astype(np.int64) + np.bincount(j, counts[i], len(links)).astype(np.int64)
            root = join_sets(root, i, j)
        found = np.flatnonzero(links)
        node = table["node"].combine_chunks()
        return pa.table({"node": node.take(found), "root": node.take(root[found]), "links": links[found]})

    return run


def _strips(turns: dict[int, np.ndarray], width: float):
    def run(batches):
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            strip = np.zeros(len(sizes), np.int64)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                vectors = unit(matrix(pa.chunked_array([batch.column("vector").take(pa.array(at))])))
                strip[at] = np.floor(vectors @ (turns[size][:, 0] if size in turns else np.eye(size)[0]) / width)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(strip)], [*batch.schema.names, "strip"])

    return run


def _tile_pairs(classes: DataFrame) -> DataFrame:
    """Each class once for every pair of tiles that it belongs to."""
    group = ["label", "size", "strip"]
    counts = block_counts(classes, group, TILE, "tiles").checkpoint()
    beside = lambda by, name: counts.select("label", "size", (F.col("strip") - by).alias("strip"), F.col("tiles").alias(name))
    counts = broadcast_if_small(counts.join(beside(1, "above"), group, "left").join(beside(-1, "below"), group, "left").checkpoint())
    upto = lambda n: F.when(F.col(n) > 0, F.sequence(F.lit(0).cast("long"), F.col(n) - 1)).otherwise(F.array().cast("array<bigint>"))
    pair = lambda strip, other, i, j, second: F.struct(strip.alias("strip"), other.alias("other"), i.alias("i"), j.alias("j"), second.alias("second"))
    tile, strip = F.pmod(F.xxhash64("node"), "tiles"), F.col("strip")
    pairs = F.concat(F.transform(upto("tiles"), lambda j: pair(strip, strip, F.least("tile", j), F.greatest("tile", j), F.col("tile") > j)),
                     F.transform(upto("above"), lambda j: pair(strip, strip + 1, F.col("tile"), j, F.lit(False))),
                     F.transform(upto("below"), lambda j: pair(strip - 1, strip, j, F.col("tile"), F.lit(True))))
    dealt = classes.join(counts, group).withColumn("tile", tile)
    return (dealt.select("label", "size", "node", "n", "vector", F.explode(pairs).alias("at"))
            .select("label", "size", "node", "n", "vector", "at.*", F.expr("at.strip = at.other and at.i = at.j").alias("alone")))


def linked_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` (the smallest id reachable) and ``kept`` of every row.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.
    """
    scratch = Scratch(vectors.sparkSession, "vector-links")
    fine = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding") & F.exists("embedding", lambda x: x != 0)
    key = F.concat(*(F.hex(F.xxhash64(F.lit(salt), "label", "embedding")) for salt in (1, 2)))
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").alias("vector"), F.when(F.coalesce(fine, F.lit(False)), key).alias("node"))
    classes = (rows.where("node is not null").groupBy("node")
               .agg(F.count("*").alias("n"), F.min("vec_id").alias("least"), F.first("label").alias("label"), F.first("vector").alias("vector"))
               .withColumn("size", F.size("vector")))
    classes = scratch.save(classes)
    turns = {}
    sample = matrix_by_size(classes.orderBy("node").limit(SAMPLE).select("size", "vector").toArrow())
    for size, found in sample.items():
        turns[size] = turn(unit(found))
    width = float(np.sqrt(2 - 2 * least)) + 1e-6
    kinds = ", ".join(f"{c} {k}" for c, k in classes.dtypes)
    placed = scratch.save(classes.mapInArrow(_strips(turns, width), f"{kinds}, strip long"))
    found = scratch.save(_tile_pairs(placed).groupBy("label", "size", "strip", "other", "i", "j")
                         .applyInArrow(_compare(turns, least), "node string, root string, links long"))
    roots = connected(found.where("node <> root").select(F.col("root").alias("a"), F.col("node").alias("b")), scratch)
    named = (classes.select("node", "n", "least").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    names = named.groupBy("root").agg(F.min("least").alias("component_id"))
    named = named.join(names, "root").select("node", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return (rows.select("vec_id", "node").join(named, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def matrix_by_size(table: pa.Table) -> dict[int, np.ndarray]:
    """Vectors of each length as one matrix."""
    sizes = table["size"].to_numpy()
    return {int(s): matrix(table["vector"].take(pa.array(np.flatnonzero(sizes == s)))) for s in np.unique(sizes)}


def near_duplicate_vectors(spark, folder: str) -> DataFrame:
    """Links and components of all vectors in one folder of tables."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
