"""Deterministic splits of documents into learning and held-out parts, and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(modulus: int, doc_id: str = "doc_id") -> Column:
    """Fold number of a document; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % modulus


def sample_ids(ids: DataFrame, most: int, *also: str) -> DataFrame:
    """At most ``most`` distinct ids, chosen by a hash, so that every run picks the same."""
    return (ids.select("doc_id", *also).where(F.col("doc_id").isNotNull()).distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
