"""Merged settlement items kept current as report snapshots arrive.

Reports are read as a stream; the receivable, payable and advance reports of one tenant
and stamp may arrive in any order and at any time.  The item table is kept in partitions
by the day of the stamp.  A micro-batch merges its items with the stored ones of the days
it brings and rewrites only these, so nothing is held in memory between batches however
long the stream runs, and a report that comes late still meets the items stored before.
Merging the same reports twice gives the same items, so a batch may safely be repeated
after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.operators import settlements as S
from ledgerspark.session import work_dir
from ledgerspark.sources.partitioned import PartitionedTable, labels_of
from ledgerspark.sources.tables import read_table_stream

KEYS = ["TenantId", "CreateDate"]
_TYPES = {"string": T.StringType(), "int": T.IntegerType(), S.MONEY_TYPE: T.DecimalType(18, 2)}
ITEM_SCHEMA = T.StructType([T.StructField("TenantId", T.IntegerType()), T.StructField("CreateDate", T.TimestampNTZType()),
                            *(T.StructField(name, _TYPES[kind]) for name, kind in S.SETTLEMENT_FIELDS)])


def item_table(spark: SparkSession, root: str) -> PartitionedTable:
    """The stored items at ``root``."""
    return PartitionedTable(spark, root, ITEM_SCHEMA)


def merge_reports(table: PartitionedTable, reports: DataFrame) -> None:
    """Adds the items of newly arrived reports to the stored ones of the same days."""
    day, reports = F.date_format("CreateDate", "yyyy-MM-dd"), S.source_reports(reports)
    days = labels_of(reports, day)
    if days:
        items = S.explode_json_records(reports).select(*KEYS, *S.FIELD_NAMES)
        table.replace(S.distinct_items(items.unionByName(table.read(days)), KEYS), day, days)


def start_settlement_stream(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                            available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts the stream that keeps the item table at ``sink`` current."""
    table = item_table(spark, sink)
    reports = read_table_stream(spark, folder, "report_data", max_files_per_trigger)
    writer = (reports.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda rows, batch: merge_reports(table, rows)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def settlement_records_stream(spark: SparkSession, folder: str, sink: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Drains the report stream into ``sink`` and returns the maintained item table."""
    base = work_dir(spark, "settlement-stream")
    sink = sink or f"{base}/items"
    checkpoint = checkpoint or f"{base}/checkpoint"
    start_settlement_stream(spark, folder, sink, checkpoint).awaitTermination()
    return item_table(spark, sink).read()
