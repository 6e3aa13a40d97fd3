"""Small ledger tables built row by row inside tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerspark.sources.tables import TABLE_SCHEMAS, LedgerTables

D = Decimal
NOON_FREE_DAY = dt.datetime(2022, 1, 1)


def frame(spark, name: str, rows: list[dict]):
    schema = TABLE_SCHEMAS[name]
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(tuples, schema)


def ledger(spark, **tables: list[dict]) -> LedgerTables:
    """LedgerTables whose tables are the given rows (every other table empty)."""
    frames = {name: frame(spark, name, tables.get(name, [])) for name in TABLE_SCHEMAS}
    return LedgerTables(spark, None, frames)


def code(dimension: str, id_: int, number=None, name=None, enova=None) -> dict:
    return {"Dimension": dimension, "Id": id_, "Number": number, "Name": name, "EnovaId": enova}
