"""Nearest neighbours by inner product, from one-bit codes of rotated vectors.

Each vector is turned by a random rotation and kept as the signs of its coordinates, one
bit each, with two scalars: its length and how well the signs align with it.  From bits
alone the inner product of a query and a vector can be estimated without bias, with a
known spread (RaBitQ, Gao and Long, 2024).  Vectors are turned within a space of four
times their dimensions, as the spread halves with four times the bits.  A query adds up one looked-up number for each
byte of a code; only vectors whose upper bound reaches the k-th best inner product known
so far are compared exactly, in double precision.

Rows are dealt into blocks of bounded size.  Each row is sent to its block and encoded
once; all queries then stream past the block, and the best k of each leave it.  The work
is queries times rows, half a byte per dimension; nothing is broadcast but the number of
blocks, and no row is left out.

Odd input: vectors that are null, zero, or hold null or non-finite components take no
part; vectors are compared with those of their own length.  Rows that repeat an id are
candidates each, and each distinct query has its own list, also where queries share an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.blocks import matrix, usable

#: Vector components in a block, about: 8,192 vectors of 64.
BLOCK_NUMBERS = 1 << 19
#: Standard deviations of the estimate that its bounds span; a miss is a one-in-millions event.
SPREAD = 5.0
#: Bits of a code for each dimension of a vector.
BITS = 4
_RESULT = "query_id long, query_key long, vec_id long, score double"
#: The signs that each byte of a code stands for.
SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A random rotation into ``BITS`` times the dimensions, the same on every machine."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size * BITS, size)))[0].T


class Block:
    """Vectors with their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.rotation = ids, vectors, rotation(vectors.shape[1])
        size = self.rotation.shape[1]
        turned, length = vectors @ self.rotation, np.linalg.norm(vectors, axis=1)
        self.codes = np.ascontiguousarray(np.packbits(turned > 0, axis=1).T)
        with np.errstate(all="ignore"):  # lengths beyond the range of doubles give bounds that rule out nothing
            aligned = np.abs(turned).sum(axis=1) / (length * np.sqrt(size))
            self.scale = length / (aligned * np.sqrt(size))
            self.spread = SPREAD * length * np.sqrt(np.maximum(1 - aligned**2, 0)) / (aligned * np.sqrt(size - 1)) + 1e-9 * length

    def tables(self, queries: np.ndarray) -> np.ndarray:
        """For each query and byte of a code, what each value of the byte adds to the estimate."""
        turned = np.zeros((len(queries), len(self.codes) * 8))
        turned[:, :self.rotation.shape[1]] = queries @ self.rotation
        return turned.reshape(len(queries), -1, 8) @ SIGNS.T

    def search(self, query_id: int, query: np.ndarray, table: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact inner products of the ``k`` nearest vectors but the query's own."""
        exact = lambda at: (self.vectors[at] * query).sum(axis=1)
        guess = table[0].take(self.codes[0])
        for part, code in zip(table[1:], self.codes[1:]):
            guess += part.take(code)
        own = self.ids == query_id
        with np.errstate(all="ignore"):
            guess *= self.scale
            guess[own] = -np.inf
            near = ~own
            first = min(4 * k, len(guess) - int(own.sum()))
            if first > k:
                known = np.partition(exact(np.argpartition(-guess, first - 1)[:first]), -k)[-k]
                near &= ~(guess + np.linalg.norm(query) * self.spread < known)
        near = np.flatnonzero(near)
        score = exact(near)
        if len(near) > k:
            good = score >= np.partition(score, -k)[-k]
            near, score = near[good], score[good]
        best = np.lexsort((self.ids[near], -score))[:k]
        return self.ids[near][best], score[best]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], bool, pa.RecordBatch]]:
    """Consecutive rows of one block that are all queries or all not."""
    for batch in batches:
        marks = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("size", "block", "asks")])
        cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                size, block, asks = marks[:, a].tolist()
                yield (size, block), bool(asks), batch.slice(a, b - a)


def _search(k: int):
    """Takes the rows of a block, then its queries."""
    def run(batches):
        place, parts, block = None, [], None
        for at, asks, part in _runs(batches):
            if at != place:
                place, parts, block = at, [], None
            if not asks:
                parts.append(part)
                continue
            if block is None:
                if not parts:
                    continue
                rows = pa.Table.from_batches(parts)
                parts, block = [], Block(rows["vec_id"].to_numpy(), matrix(rows["embedding"]))
            ids, keys = (part.column(c).to_numpy() for c in ("vec_id", "key"))
            queries, found = matrix(pa.chunked_array([part.column("embedding")])), []
            for first in range(0, len(ids), 256):
                for n, table in enumerate(block.tables(queries[first:first + 256]), first):
                    found.append(block.search(ids[n], queries[n], table, k))
            sizes = [len(near) for near, _ in found]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, sizes)), pa.array(np.repeat(keys, sizes)),
                                              *(pa.array(np.concatenate(c)) for c in zip(*found))], ["query_id", "query_key", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``; both have ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.
    """
    single = all(dict(df.dtypes)["embedding"] == "array<float>" for df in (vectors, queries))

    def clean(df: DataFrame) -> DataFrame:
        fine = F.col("vec_id").isNotNull() & usable("embedding") & F.exists("embedding", lambda x: x != 0)
        return (df.where(fine).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>" if single else "array<double>"))
                .select("*", F.size("embedding").alias("size"), F.xxhash64("vec_id", "embedding").alias("key")))

    rows, asked = clean(vectors), clean(queries).dropDuplicates(["vec_id", "key"])
    counts = rows.groupBy("size").agg(F.ceil(F.count("*") * F.col("size") / BLOCK_NUMBERS).alias("blocks")).checkpoint()
    total = counts.agg(F.sum("blocks").alias("n")).first()["n"] or 1
    dealt = lambda df, block, asks: df.join(F.broadcast(counts), "size").select("size", block.alias("block"), F.lit(asks).alias("asks"), "vec_id", "key", "embedding")
    both = dealt(rows, F.pmod("key", "blocks"), False).unionByName(dealt(asked, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)), True))
    part = F.pmod(F.col("block") + F.xxhash64("size") % 1_000_003, F.lit(total)).cast("int")
    found = both.repartitionById(total, part).sortWithinPartitions("size", "block", "asks").mapInArrow(_search(k), _RESULT)
    best = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark, folder: str) -> DataFrame:
    """The 20 nearest of all vectors for every 20th."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)
