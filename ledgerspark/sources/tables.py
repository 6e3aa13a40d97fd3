"""Declared schemas of the ledger tables and a typed scan over a table folder.

Each table lives in ``<folder>/<name>.parquet``.  Reads always apply the
declared schema so that a job fails fast on a column of the wrong type instead
of computing with it, and so that Catalyst can prune the scan down to the
columns an operator actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 4)
TS = T.TimestampNTZType()
S = T.StringType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "bank_statement_details": _schema(
        ("BankStatementDetailId", L), ("EnovaId", L), ("PaymentDate", TS),
        ("Description", S), ("AccountNumber", S), ("Amount", MONEY),
        ("Currency", S), ("OriginalCurrencyAmount", MONEY),
        ("OriginalCurrency", S), ("Status", S)),
    "dimensions_controlling": _schema(
        ("BankStatementDetailId", L), ("CostAccountId", L), ("DeferredAccountId", L),
        ("ExpenseDate", TS), ("PositionAmount", MONEY)),
    "dimensions_accountant": _schema(
        ("DimensionAccountantId", L), ("BankStatementDetailId", L), ("VatRateId", L),
        ("CreditorId", L), ("PostingDescription", S), ("DocumentNumber", S),
        ("VatDate", TS), ("InvoiceIssueDate", TS), ("AmountInOriginalCurrency", MONEY),
        ("OriginalCurrency", S), ("AmountInPln", MONEY), ("ExchangeRate", RATE)),
    "dimensions_key_account": _schema(
        ("EnovaId", L), ("ExpenditureTypeId", L), ("CostTypeId", L), ("CostCenterId", L),
        ("ProjectId", L), ("CustomerId", L), ("CountryId", L), ("NumberOfPeople", I),
        ("VehicleTypeId", L), ("VehicleId", L), ("VehiclePlateNumber", S),
        ("ProjectName", S), ("Comment", S), ("IsReinvoiced", B), ("NumberOfDocument", S)),
    "ledger_codes": _schema(
        ("Id", L), ("Dimension", S), ("EnovaId", L), ("Number", S), ("Name", S)),
    "accounts": _schema(
        ("Id", L), ("TenantId", I), ("Node", S), ("Symbol", S), ("Name", S), ("Type", S)),
    "trial_balance_map_entries": _schema(
        ("Id", L), ("AccountId", L), ("MapEntryId", L), ("CreateDate", TS)),
    "map_entries": _schema(("Id", L), ("Data", S)),
    "trial_balance_amounts": _schema(
        ("AccountId", L), ("EnovaAmountId", L), ("CreateDate", TS)),
    "enova_amounts": _schema(("Id", L), ("Data", S)),
    "tree_nodes": _schema(
        ("Id", L), ("ReportId", I), ("Node", S), ("ReportNode", S),
        ("Description", S), ("IsNegative", B)),
    "report_data": _schema(
        ("Id", L), ("TenantId", I), ("ReportId", I), ("CreateDate", TS), ("Data", S)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Typed scan of one ledger table: declared schema, declared column order."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name)).select(*schema.names)


#: Tables whose size is fixed (code lists, the report tree); all others grow with volume.
FIXED_TABLES = frozenset({"ledger_codes", "tree_nodes"})


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    A growing table stored as a few large files (or one row group) would
    otherwise run every narrow step downstream - JSON parsing, broadcast
    joins, column derivation - in a handful of tasks.  Scans that already have
    enough partitions (any table at scale) are returned unchanged, so no
    shuffle is added there.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def typed_scan(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Reads the declared columns of one table with their declared types."""
    return read_table(spark, folder, table)


class LedgerTables:
    """Lazy, typed access to the ledger tables of one folder.

    ``tables.accounts`` reads ``<folder>/accounts.parquet`` on first use;
    growing tables are spread over the cluster's cores (see :func:`spread`).
    Individual tables may be replaced (``tables.with_table(name, df)``), which
    is how streaming jobs and tests substitute their own inputs.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_path(cls, spark: SparkSession, folder: str) -> "LedgerTables":
        return cls(spark, folder)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name!r} was not given and no folder is set")
            df = read_table(self.spark, self.folder, name)
            self._frames[name] = df if name in FIXED_TABLES else spread(df)
        return self._frames[name]

    def with_table(self, name: str, df: DataFrame) -> "LedgerTables":
        frames = dict(self._frames)
        frames[name] = df
        return LedgerTables(self.spark, self.folder, frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def table_glob(folder: str, name: str) -> str:
    """A path pattern that matches exactly ``<folder>/<name>.parquet`` (file or folder).

    File stream sources need a pattern or a folder; the brace form keeps a
    single-file table readable as a stream, and new files dropped into a
    ``<name>.parquet`` folder are picked up as they arrive.
    """
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming typed scan of one ledger table."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_glob(folder, name)).select(*TABLE_SCHEMAS[name].names)
