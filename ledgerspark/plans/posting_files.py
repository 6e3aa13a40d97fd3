"""Import files for the target system: one per register month, published as one set.

Each file holds one month's posting rows in import order, one JSON object per line with the
import columns in their order.  JSON keeps every value as it is: a missing text stays apart
from an empty one, and spaces, quotes, line breaks and letters of any language survive.
Files are compressed by gzip, as most of their text is the same names in every row.

A set of files is one version (see :mod:`ledgerspark.sources.versioned`): the files of an
earlier run, also of months that now have no rows, are replaced as a whole once all new
ones are written, and stay in place if the run fails.  A month is one file, so its rows are
sorted and written by one task, which spills to disk and holds no month in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.operators.allocation import ID
from ledgerspark.operators.postings import POSTING_COLUMN_NAMES, POSTING_SCHEMA
from ledgerspark.plans.incremental import register_month
from ledgerspark.sources.versioned import VersionedTable

#: Name of the file for rows without a register date.
NO_MONTH = "undated"
FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "true"}


def write_posting_files(rows: DataFrame, root: str) -> None:
    """Writes ``rows`` as the next set of files under ``root``."""
    month = F.coalesce(register_month(), F.lit(NO_MONTH)).alias("Month")
    with VersionedTable(rows.sparkSession, root).new_version() as folder:
        (rows.select(month, *POSTING_COLUMN_NAMES).repartition("Month").sortWithinPartitions("Month", ID, "DataDokumentu")
         .write.partitionBy("Month").options(compression="gzip", **FORMAT).json(f"{folder}/files"))


def read_posting_files(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the current set of files, with the month of their file (NULL for undated rows)."""
    schema = T.StructType([*POSTING_SCHEMA.fields, T.StructField("Month", T.StringType())])
    rows = spark.read.schema(schema).options(mode="FAILFAST", **FORMAT).json(VersionedTable(spark, root).current_path("files"))
    return rows.select(F.when(F.col("Month") != NO_MONTH, F.col("Month")).alias("Month"), *POSTING_COLUMN_NAMES)
