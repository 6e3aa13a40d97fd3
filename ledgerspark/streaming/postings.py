"""Posting rows produced continuously as bank-statement lines arrive.

Statements are read as a stream.  Each micro-batch reads positions, records and code lists
as they stand then, narrowed to the batch's statements, so its cost follows the batch and
not all positions.  Its rows become one partition of the postings table, named after the
batch: a batch that is repeated after a stop replaces its own rows, so no statement is
lost or posted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.operators.postings import POSTING_SCHEMA
from ledgerspark.plans.bank_postings import posting_rows
from ledgerspark.plans.incremental import scoped_to
from ledgerspark.session import work_dir
from ledgerspark.sources.partitioned import PartitionedTable
from ledgerspark.sources.tables import LedgerTables, read_table_stream


def post_batch(tables: LedgerTables, table: PartitionedTable, statements: DataFrame, batch: int) -> None:
    """Stores the posting rows of one batch of statements."""
    statements = statements.persist()
    label = f"batch-{batch:09d}"
    table.replace(posting_rows(scoped_to(tables, statements), statements=statements), F.lit(label), [label])
    statements.unpersist()


def start_postings_stream(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                          available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts the stream that adds posting rows to the partitioned table at ``sink``."""
    table = PartitionedTable(spark, sink, POSTING_SCHEMA)
    statements = read_table_stream(spark, folder, "bank_statement_details", max_files_per_trigger)
    writer = (statements.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda rows, batch: post_batch(LedgerTables.from_path(spark, folder), table, rows, batch)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def bank_postings_stream(spark: SparkSession, folder: str, sink: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Drains the statement stream into ``sink`` and returns the postings table.

    Without a sink, a new folder under the session's checkpoint folder is used.
    """
    base = work_dir(spark, "bank-postings-stream")
    sink = sink or f"{base}/rows"
    checkpoint = checkpoint or f"{base}/checkpoint"
    start_postings_stream(spark, folder, sink, checkpoint).awaitTermination()
    return PartitionedTable(spark, sink, POSTING_SCHEMA).read()
