"""Report documents: ordered rows folded into one JSON array per group.

A document is built in two steps that both scale out: every row is
serialised to its JSON object where it is (in parallel), then the finished
member texts of each group are collected with their sort keys, sorted and
joined.  Only one group's member texts ever meet in one task - the document
itself has to be one value.  NULL members are omitted, as in the source
system's JSON output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

c = F.col


def json_document(rows: DataFrame, members: Sequence[str], order: Sequence[Column],
                  keys: Sequence[str] = (), present: Column | None = None) -> DataFrame:
    """``(keys..., Data)``: the JSON array of ``members`` objects per ``keys`` group.

    ``order`` are ascending sort keys (build descending or NULL-placement
    keys into them); rows equal on all of them are ordered by their JSON text.
    With no keys the result is exactly one row, with ``Data`` NULL when there
    are no rows; with keys, one row per group.  Rows that are not ``present`` are
    no part of a document, but their group has one, if only with NULL ``Data``.
    """
    entry = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)],
                     F.to_json(F.struct(*[c(m) for m in members])).alias("json"))
    collected = F.collect_list(entry if present is None else F.when(present, entry)).alias("_rows")
    grouped = rows.groupBy(*keys).agg(collected) if keys else rows.agg(collected)
    texts = F.transform(F.sort_array(c("_rows")), lambda x: x["json"])
    data = F.when(F.size(c("_rows")) > 0,
                  F.concat(F.lit("["), F.array_join(texts, ","), F.lit("]")))
    return grouped.select(*keys, data.alias("Data"))


def report_envelope(doc: DataFrame, report_id: int, keep_empty: bool) -> DataFrame:
    """Adds the constant ``ReportId`` after the keys.

    With ``keep_empty`` a group without rows keeps its row with NULL ``Data``;
    without it such rows are dropped.
    """
    keys = [x for x in doc.columns if x != "Data"]
    out = doc if keep_empty else doc.filter(c("Data").isNotNull())
    return out.select(*keys, F.lit(report_id).alias("ReportId"), "Data")
