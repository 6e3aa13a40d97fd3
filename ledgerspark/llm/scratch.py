"""Tables that one run writes to the session's shared folder, reads again and removes when used up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.session import work_dir


class Scratch:
    """Intermediate tables of one run, in a new folder of their own.

    A table read back does not depend on executors that may be gone, nor on a long plan.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.number = spark, work_dir(spark, name), 0
        self._paths: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Writes the table and returns it as read again."""
        self.number += 1
        path = f"{self.root}/{self.number}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(saved)] = path
        saved._scratch = self  # keeps the id in use
        return saved

    def drop(self, *tables: DataFrame | None) -> None:
        """Removes tables that :meth:`save` returned; nothing may read them any more."""
        jvm = self.spark.sparkContext._jvm
        for table in tables:
            if table is not None and (path := self._paths.pop(id(table), None)):
                path = jvm.org.apache.hadoop.fs.Path(path)
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
