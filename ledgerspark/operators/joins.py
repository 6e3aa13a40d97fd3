"""Join helpers that keep broadcasts bounded.

A side is broadcast only after a bounded check of its row count
(``limit(n + 1).count()`` never reads more than ``n + 1`` rows).  Beyond the
bound the hint is not given and Spark plans a shuffle join, which adaptive
query execution may still turn into a broadcast once it has seen the real
size, or split when one key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of rows a code table or report tree may have to be broadcast
#: (a few narrow columns: about 15 MB at the bound).
MAX_BROADCAST_ROWS = 250_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df
