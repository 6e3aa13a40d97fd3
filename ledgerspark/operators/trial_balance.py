"""Trial balance: accounts, mapping versions, balance snapshots, line balances.

Every operator works on many tenants and snapshot stamps at once.  The unit of
work is a *snapshot*: a (``TenantId``, ``CreateDate``) pair; DataFrames of
snapshot-level data carry those two columns as keys through every join and
aggregate, so tenants never mix even when their stamps coincide.  A single
report is the same computation over a one-row set of snapshots.

Paths (``Node``) are compared within a tenant only and level by level as
integers (see :mod:`ledgerspark.functions.paths`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions import json as J
from ledgerspark.functions import paths
from ledgerspark.functions.text import text_equals, text_is

c = F.col
SNAPSHOT = ["TenantId", "CreateDate"]

#: Account type of profit-and-loss accounts.
PROFIT_AND_LOSS = "Wynikowe"
#: Report ids of the two thin-cap report trees.
THIN_CAP_REPORTS = (22, 27)
#: Mapping element names of the debit and credit side.
DEBIT_NAME, CREDIT_NAME = "TreeNodeDebitId", "TreeNodeCreditId"
BALANCE = T.DecimalType(12, 2)
LINE_BALANCE = T.DecimalType(22, 2)


# --------------------------------------------------------------------------- accounts

def tenant_accounts(accounts: DataFrame, tenant_id: int | None = None) -> DataFrame:
    """Profit-and-loss accounts of one tenant, or of every tenant."""
    out = accounts.filter(text_equals(c("Type"), PROFIT_AND_LOSS))
    if tenant_id is not None:
        out = out.filter(c("TenantId") == F.lit(tenant_id))
    return out.select("Id", "TenantId", "Node", "Symbol")


def leaf_accounts(pl_accounts: DataFrame) -> DataFrame:
    """Accounts with no child among the same tenant's given accounts (anti join)."""
    keyed = pl_accounts.withColumn("_node", paths.path_key(c("Node")))
    parents = (pl_accounts.select("TenantId", paths.parent_key(c("Node")).alias("_node"))
               .filter(c("_node").isNotNull()).distinct())
    return (keyed.join(parents, on=["TenantId", "_node"], how="left_anti")
            .select(*pl_accounts.columns))


# --------------------------------------------------------------------------- mappings

def mapping_as_of(versions: DataFrame, at, latest_date_wins: bool = False) -> DataFrame:
    """Mapping version per account in force at one time.

    Among versions dated at or before ``at``: the largest ``Id`` wins (even if
    a lower id is dated later); ``CreateDate`` is the latest such date.  With
    ``latest_date_wins=True`` the version with the latest date wins instead
    (ties: the larger id) and ``Id`` is that version's.
    """
    stamp = at if isinstance(at, Column) else F.lit(at).cast("timestamp_ntz")
    order = F.struct("CreateDate", "Id") if latest_date_wins else c("Id")
    return (versions.filter(c("CreateDate") <= stamp)
            .groupBy("AccountId")
            .agg(F.max_by("Id", order).alias("Id"), F.max("CreateDate").alias("CreateDate"),
                 F.max_by("MapEntryId", order).alias("MapEntryId")))


def mapping_as_of_each(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """As-of lookup for many (account, time) requests in one pass.

    ``requests`` has ``AccountId``, ``CreateDate`` and any other columns.
    Versions and requests are merged into one time line per account and a
    running maximum over it gives, at each request, the largest version id and
    latest date seen so far.  This is linear in the rows of an account - no
    account x version product is formed.  Requests with no version before them
    get NULL ``VersionId``.
    """
    extra = [x for x in requests.columns if x not in ("AccountId", "CreateDate")]
    v = versions.filter(c("CreateDate").isNotNull() & c("AccountId").isNotNull()).select(
        "AccountId", "CreateDate", F.lit(0).alias("_req"),
        F.struct(c("Id").alias("id"), c("MapEntryId").alias("entry")).alias("_ver"),
        c("CreateDate").alias("_vdate"),
        *[F.lit(None).cast(requests.schema[x].dataType).alias(x) for x in extra])
    r = requests.select("AccountId", "CreateDate", F.lit(1).alias("_req"),
                        F.lit(None).cast("struct<id:bigint,entry:bigint>").alias("_ver"),
                        F.lit(None).cast("timestamp_ntz").alias("_vdate"), *extra)
    w = (Window.partitionBy("AccountId").orderBy("CreateDate", "_req")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (v.unionByName(r)
            .withColumn("_best", F.max("_ver").over(w))
            .withColumn("VersionDate", F.max("_vdate").over(w))
            .filter(c("_req") == 1)
            .select("AccountId", "CreateDate", *extra,
                    c("_best.id").alias("VersionId"), "VersionDate",
                    c("_best.entry").alias("MapEntryId")))


def mapping_elements(map_entries: DataFrame, report_ids=THIN_CAP_REPORTS) -> DataFrame:
    """Elements of each mapping payload that belong to the thin-cap reports.

    ``ReportId`` may be a JSON number or a numeric string.  ``Strona`` is
    ``Wn`` for the debit name, ``Ma`` for the credit name, NULL otherwise.
    Each payload is parsed once.
    """
    e = map_entries.select(c("Id").alias("MapEntryId"),
                           F.explode(J.elements(J.parse(c("Data"), c("Id")))).alias("_e"))
    report = J.typed_member(c("_e"), "ReportId", "string").try_cast("decimal(38,6)")
    name = J.typed_member(c("_e"), "Name", "string")
    return (e.filter(report.isin(list(report_ids)))
            .select("MapEntryId",
                    J.typed_member(c("_e"), "Value", "int").alias("TreeNodeId"),
                    F.when(text_is(name, DEBIT_NAME), F.lit("Wn"))
                     .when(text_is(name, CREDIT_NAME), F.lit("Ma")).alias("Strona")))


# --------------------------------------------------------------------------- balances

def balance_objects(df: DataFrame) -> DataFrame:
    """Explodes a ``Data`` payload column into one row per balance object.

    A lone JSON object gives one row, an array one row per element; NULL or
    blank payloads give none.  Other columns are kept; the first names the row
    of an unreadable payload.
    """
    others = [x for x in df.columns if x != "Data"]
    objs = df.select(*others, F.explode(J.objects(J.parse(c("Data"), c(others[0])))).alias("_o"))
    return objs.select(*others, *[J.typed_member(c("_o"), n, "decimal(12,2)").alias(n)
                                  for n in ("ObrotyWn", "ObrotyMa", "SaldoWn", "SaldoMa")])


def parse_trial_balance(enova_amounts: DataFrame) -> DataFrame:
    """Turnover and balance figures of each payload object (a lone object or array elements)."""
    return balance_objects(enova_amounts.select("Id", "Data"))


def unpivot_sides(parsed: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """``SaldoWn`` / ``SaldoMa`` -> one (``Strona``, ``Saldo``) row per non-zero side."""
    ids = ids or ["Id"]
    return (parsed.select(*ids, c("SaldoWn").alias("Wn"), c("SaldoMa").alias("Ma"))
            .unpivot(ids, ["Wn", "Ma"], "Strona", "Saldo")
            .filter(c("Saldo").isNotNull() & (c("Saldo") != 0)))


def side_balances(mappings: DataFrame, balances: DataFrame, keys: list[str]) -> DataFrame:
    """``SUM(-Saldo)`` per account and report line over (mapping element, balance) pairs.

    Both sides are pre-aggregated before they meet - balances per
    (account, side), mapping elements counted per (account, side, line) - so
    repeated rows multiply exactly as pairs would, without forming the pairs.
    """
    b = (balances.groupBy(*keys, "AccountId", "Strona")
         .agg(F.sum("Saldo").alias("_sum")))
    m = (mappings.filter(c("Strona").isNotNull())
         .groupBy(*keys, "AccountId", "Strona", "TreeNodeId")
         .agg(F.count(F.lit(1)).alias("_n")))
    return (m.join(b, on=[*keys, "AccountId", "Strona"], how="inner")
            .groupBy(*keys, "AccountId", "TreeNodeId")
            .agg(F.sum(-c("_sum") * c("_n")).cast(LINE_BALANCE).alias("Saldo")))


def describe_positions(side: DataFrame, tree_nodes: DataFrame, accounts: DataFrame,
                       keys: list[str]) -> DataFrame:
    """Line attributes and account symbol and name for each account's line balance."""
    lines = tree_nodes.select(c("Id").alias("TreeNodeId"), "Description", "IsNegative",
                              "ReportNode")
    accts = accounts.select(c("Id").alias("AccountId"), "Symbol", "Name")
    return (side.join(lines, on="TreeNodeId", how="inner")
            .join(accts, on="AccountId", how="inner")
            .select(*keys, c("TreeNodeId").cast("bigint").alias("Id"), "AccountId", "Symbol", "Name",
                    "Description", "IsNegative", "ReportNode", "Saldo"))
