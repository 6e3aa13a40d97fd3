"""A Parquet table whose partitions are replaced one by one, all at once or not at all.

Rows lie in partitions told apart by a label, such as a month.  Data files are written to
new folders and never changed.  A *manifest*, a small versioned table, says which folder
holds each partition; a run writes the partitions it touches and then commits a manifest
that names their new folders and the old ones of all others.  Readers see one manifest,
so they see a run whole or not at all, and a run that stops half way changes nothing.

Folders that no manifest names any more stay on disk until somebody removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.sources.versioned import VersionedTable

LABEL = "_partition"
#: Label of rows that have none.
UNLABELLED = "none"


class PartitionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.manifest = VersionedTable(spark, f"{self.root}/manifest")

    def folders(self) -> dict[str, str]:
        """Folder of each partition, relative to the table; one row per partition, so a short list."""
        if self.manifest.current_version() is None:
            return {}
        return {r["label"]: r["folder"] for r in self.manifest.read().collect()}

    def read(self, labels: Iterable[str] | None = None) -> DataFrame:
        """All rows, or those of the given partitions."""
        wanted = None if labels is None else set(labels)
        paths = [f"{self.root}/{folder}" for label, folder in sorted(self.folders().items()) if wanted is None or label in wanted]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, label: Column, labels: Iterable[str]) -> int:
        """Makes ``rows`` the whole content of the partitions ``labels``; the others keep their files.

        Returns the version of the manifest.
        """
        run, labels = f"data/{uuid.uuid4().hex}", set(labels)
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        # the hint lets Spark split large partitions over several files and put small ones into one
        marked = rows.select(*columns, F.coalesce(label, F.lit(UNLABELLED)).alias(LABEL)).hint("rebalance", F.col(LABEL))
        marked.write.partitionBy(LABEL).parquet(f"{self.root}/{run}")
        written = {name[len(LABEL) + 1:]: f"{run}/{name}" for name in self.manifest.folders_in(f"{self.root}/{run}") if name.startswith(f"{LABEL}=")}
        if not written.keys() <= labels:
            raise ValueError(f"rows of partitions that were not to be replaced: {sorted(written.keys() - labels)[:5]}")
        folders = {k: v for k, v in self.folders().items() if k not in labels} | written
        return self.manifest.commit(self.spark.createDataFrame(sorted(folders.items()), "label string, folder string").coalesce(1))


def labels_of(rows: DataFrame, label: Column) -> set[str]:
    """The partitions that rows belong to."""
    return {r[0] for r in rows.select(F.coalesce(label, F.lit(UNLABELLED))).distinct().collect()}
