"""A Parquet table replaced as one unit, by numbered versions.

The table at ``root`` is a set of version folders ``version=000001``,
``version=000002`` ...  A version counts only once Spark's job commit has
written its ``_SUCCESS`` marker; the current table is the highest committed
version.  A writer computes the next version from the current one and writes
it to a fresh folder, so a run that stops half way leaves the current version
untouched, and running again yields the same table.  Two writers racing for
the same number cannot both succeed: the second finds the folder taken.

Paths go through the Hadoop FileSystem of the session, so ``root`` may live on
any store Spark can write to.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

PREFIX = "version="


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _committed(self) -> list[int]:
        root = self._path(self.root)
        if not self._fs.exists(root):
            return []
        out = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(PREFIX) and name[len(PREFIX):].isdigit():
                if self._fs.exists(self._path(status.getPath(), "_SUCCESS")):
                    out.append(int(name[len(PREFIX):]))
        return sorted(out)

    def version_path(self, number: int) -> str:
        return f"{self.root}/{PREFIX}{number:06d}"

    def current_version(self) -> int | None:
        done = self._committed()
        return done[-1] if done else None

    def read(self) -> DataFrame:
        number = self.current_version()
        if number is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.version_path(number))

    def folders_in(self, path: str) -> list[str]:
        """Names of the folders directly under ``path``."""
        return [s.getPath().getName() for s in self._fs.listStatus(self._path(path)) if s.isDirectory()]

    def _next_free(self) -> int:
        root = self._path(self.root)
        taken = [0]
        if self._fs.exists(root):
            for status in self._fs.listStatus(root):
                name = status.getPath().getName()
                if name.startswith(PREFIX) and name[len(PREFIX):].isdigit():
                    taken.append(int(name[len(PREFIX):]))
        return max(taken) + 1

    def commit(self, df: DataFrame) -> int:
        """Writes ``df`` as the next version; it becomes current when the write commits."""
        number = self._next_free()
        df.write.mode("errorifexists").parquet(self.version_path(number))
        return number

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Folder of a new version made of several parts, such as two tables or one file per month.

        It becomes current when the block ends; if that fails, the version before stays current.
        """
        path = self.version_path(self._next_free())
        yield path
        self._fs.create(self._path(path, "_SUCCESS"), False).close()

    def current_path(self, part: str = "") -> str:
        """Folder of the current version, or of one of its parts."""
        number = self.current_version()
        if number is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return f"{self.version_path(number)}/{part}".rstrip("/")


def publish(df: DataFrame, root: str) -> DataFrame:
    """Replaces the table at ``root`` by ``df`` and returns it as read again."""
    table = VersionedTable(df.sparkSession, root)
    table.commit(df)
    return table.read()
