"""Compares a set of queries with all rows of a table, block by block.

Queries and rows are dealt into blocks of bounded size by a hash, apart for each value of
some columns; every block of queries meets every block of rows in one group.  A frequent
value gets more blocks, so no group grows with the table, and nothing is broadcast but the
number of blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.joins import broadcast_if_small

QUERY_BLOCK, ROW_BLOCK = 4_096, 16_384


def usable(vector: str) -> Column:
    """The vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(F.col(vector).cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    flat = pa.concat_arrays([chunk.flatten() for chunk in column.chunks]) if column.num_chunks else pa.array([], pa.float64())
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def block_counts(rows: DataFrame, on: list[str], most: int, name: str) -> DataFrame:
    """How many blocks of about ``most`` rows each value of ``on`` needs."""
    return rows.groupBy(*on).agg((F.floor((F.count("*") - 1) / most) + 1).alias(name))


def meet(queries: DataFrame, rows: DataFrame, on: list[str], search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``search(queries, rows)`` for every pair of blocks that agree in ``on``; both have a column ``key`` to deal them by."""
    counts = block_counts(queries, on, QUERY_BLOCK, "_queries").join(block_counts(rows, on, ROW_BLOCK, "_rows"), on)
    counts = broadcast_if_small(counts.checkpoint())
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        df = df.join(counts, on).withColumn(f"{own}_block", F.pmod("key", own)).withColumn(f"{other}_block", every(other))
        return df.drop("_queries", "_rows").groupBy(*on, "_queries_block", "_rows_block")

    return dealt(queries, "_queries", "_rows").cogroup(dealt(rows, "_rows", "_queries")).applyInArrow(search, schema)
