"""Thin-cap report pipeline over a set of balance snapshots.

``ThinCapRun`` wires the trial-balance and report-tree operators for any set
of snapshots - every (tenant, stamp) of the data, or just one.  Each property
is a lazy DataFrame keyed by ``TenantId`` and ``CreateDate``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions import paths
from ledgerspark.functions.text import fold
from ledgerspark.operators import report_tree as RT
from ledgerspark.operators import trial_balance as TB
from ledgerspark.operators.joins import broadcast_if_small
from ledgerspark.sources.tables import LedgerTables

c = F.col
KEYS = TB.SNAPSHOT


def valid_snapshot() -> F.Column:
    """A snapshot needs a tenant and an exact stamp; NULL is neither."""
    return c("TenantId").isNotNull() & c("CreateDate").isNotNull()


def all_snapshots(tables: LedgerTables) -> DataFrame:
    """Every (tenant, stamp) with a balance row for one of the tenant's accounts."""
    owners = tables.accounts.select(c("Id").alias("AccountId"), "TenantId")
    return (tables.trial_balance_amounts.join(owners, on="AccountId", how="inner")
            .select(*KEYS).filter(valid_snapshot()).distinct())


def one_snapshot(tables: LedgerTables, tenant_id: int, create_date) -> DataFrame:
    """The one-row snapshot set of a given tenant and stamp."""
    return tables.spark.range(1).select(
        F.lit(tenant_id).cast("int").alias("TenantId"),
        F.lit(create_date).cast("timestamp_ntz").alias("CreateDate"))


class ThinCapRun:
    """All stages of the thin-cap computation for ``snapshots``.

    ``every_snapshot=True`` says that ``snapshots`` holds every snapshot of the
    tables (as :func:`all_snapshots` does); the inputs then need no
    restriction to the requested snapshots and those semi joins are skipped.
    """

    def __init__(self, tables: LedgerTables, snapshots: DataFrame, every_snapshot: bool = False,
                 tenant_id: int | None = None, create_date=None):
        self.t = tables
        self.snapshots = snapshots
        self.every_snapshot = every_snapshot
        # Literal restrictions of a single-snapshot run; they reach the Parquet
        # scans as pushed filters, so only that tenant's accounts, that stamp's
        # balance rows and the versions dated up to it are read.
        self.tenant_id = tenant_id
        self.create_date = create_date

    @classmethod
    def single(cls, tables: LedgerTables, tenant_id: int, create_date) -> "ThinCapRun":
        """The run for one tenant and one exact stamp."""
        return cls(tables, one_snapshot(tables, tenant_id, create_date),
                   tenant_id=tenant_id, create_date=create_date)

    def _stamp(self):
        return F.lit(self.create_date).cast("timestamp_ntz")

    @cached_property
    def tree(self) -> DataFrame:
        return broadcast_if_small(self.t.tree_nodes)

    @cached_property
    def leaves(self) -> DataFrame:
        pl = TB.tenant_accounts(self.t.accounts, self.tenant_id)
        if not self.every_snapshot:
            tenants = self.snapshots.select("TenantId").distinct()
            pl = pl.join(tenants, on="TenantId", how="left_semi")
        return TB.leaf_accounts(pl)

    @cached_property
    def leaf_amounts(self) -> DataFrame:
        """Balance rows of leaf P&L accounts at the requested stamps."""
        leaf = self.leaves.select(c("Id").alias("AccountId"), "TenantId")
        amounts = self.t.trial_balance_amounts
        if self.create_date is not None:
            amounts = amounts.filter(c("CreateDate") == self._stamp())
        rows = amounts.join(leaf, on="AccountId", how="inner")
        if self.every_snapshot:
            return rows.filter(valid_snapshot())
        return rows.join(self.snapshots, on=KEYS, how="left_semi")

    @cached_property
    def versions(self) -> DataFrame:
        """Mapping version in force for each leaf account with a balance, per snapshot."""
        requests = self.leaf_amounts.select("AccountId", *KEYS).distinct()
        versions = self.t.trial_balance_map_entries
        if self.create_date is not None:
            versions = versions.filter(c("CreateDate") <= self._stamp())
        return TB.mapping_as_of_each(versions, requests)

    @cached_property
    def current(self) -> DataFrame:
        """Versions whose payload exists."""
        payloads = self.t.map_entries.select(c("Id").alias("MapEntryId"))
        return (self.versions.filter(c("VersionId").isNotNull())
                .join(payloads, on="MapEntryId", how="left_semi"))

    @cached_property
    def account_mappings(self) -> DataFrame:
        return (self.current.select(*KEYS, "AccountId", "MapEntryId")
                .join(TB.mapping_elements(self.t.map_entries), on="MapEntryId", how="inner")
                .select(*KEYS, "AccountId", "TreeNodeId", "Strona"))

    @cached_property
    def balances(self) -> DataFrame:
        mapped = self.leaf_amounts.join(self.current.select(*KEYS, "AccountId"),
                                        on=[*KEYS, "AccountId"], how="left_semi")
        payloads = self.t.enova_amounts.select(c("Id").alias("EnovaAmountId"), "Data")
        objs = TB.balance_objects(mapped.join(payloads, on="EnovaAmountId", how="inner"))
        return TB.unpivot_sides(objs, [*KEYS, "AccountId", "EnovaAmountId"])

    @cached_property
    def side_balances(self) -> DataFrame:
        return TB.side_balances(self.account_mappings, self.balances, KEYS)

    @cached_property
    def positions(self) -> DataFrame:
        return TB.describe_positions(self.side_balances, self.tree, self.t.accounts, KEYS)

    @cached_property
    def subtotals(self) -> DataFrame:
        return RT.with_subtotals(self.positions, KEYS)

    @cached_property
    def lines(self) -> DataFrame:
        return RT.report_tree(self.t.tree_nodes)

    @cached_property
    def filled(self) -> DataFrame:
        return RT.fill_report_tree(self.lines, self.subtotals, KEYS, self.snapshots)

    @cached_property
    def rolled(self) -> DataFrame:
        return RT.rollup_report(self.filled, KEYS)

    @cached_property
    def classified(self) -> DataFrame:
        return RT.classify_positions(self.rolled)

    @cached_property
    def presented(self) -> DataFrame:
        return RT.present_report(self.classified, KEYS)

    @cached_property
    def documents(self) -> DataFrame:
        return RT.report_documents(self.presented, KEYS)


class RestatedRun(ThinCapRun):
    """The same snapshots as their reports would be with each account's newest mapping."""

    @cached_property
    def versions(self) -> DataFrame:
        requests = self.leaf_amounts.select("AccountId", *KEYS).distinct()
        return requests.join(newest_mappings(self.t.trial_balance_map_entries), on="AccountId", how="left")


def newest_mappings(versions: DataFrame) -> DataFrame:
    """The version with the largest id of each account, whenever it is dated."""
    newest = F.max(F.struct(c("Id").alias("VersionId"), "MapEntryId"))
    return (versions.filter(c("CreateDate").isNotNull()).groupBy("AccountId").agg(newest.alias("_v"))
            .select("AccountId", "_v.VersionId", "_v.MapEntryId"))


def latest_snapshots(tables: LedgerTables, at) -> DataFrame:
    """Each tenant's latest snapshot at or before ``at``."""
    stamp = F.lit(at).cast("timestamp_ntz")
    return all_snapshots(tables).filter(c("CreateDate") <= stamp).groupBy("TenantId").agg(F.max("CreateDate").alias("CreateDate"))


def trial_balance_by_line(run: ThinCapRun) -> DataFrame:
    """Mapped balance and number of accounts per report line and snapshot."""
    return (run.side_balances.groupBy(*KEYS, "TreeNodeId")
            .agg(F.sum("Saldo").cast("decimal(32,2)").alias("Saldo"),
                 F.countDistinct("AccountId").alias("Accounts")))


def unmapped_balance_accounts(run: ThinCapRun) -> DataFrame:
    """Leaf accounts with a non-zero balance that reach no thin-cap report line."""
    payloads = run.t.enova_amounts.select(c("Id").alias("EnovaAmountId"), "Data")
    objs = TB.balance_objects(run.leaf_amounts.join(payloads, on="EnovaAmountId", how="inner"))
    with_balance = (TB.unpivot_sides(objs, [*KEYS, "AccountId"])
                    .select(*KEYS, "AccountId").distinct())
    reaching = (run.account_mappings.filter(c("Strona").isNotNull())
                .select(*KEYS, "AccountId").distinct().withColumn("_reach", F.lit(True)))
    symbols = run.t.accounts.select(c("Id").alias("AccountId"), "Symbol")
    return (with_balance
            .join(run.versions.select(*KEYS, "AccountId", "VersionId"), on=[*KEYS, "AccountId"],
                  how="left")
            .join(reaching, on=[*KEYS, "AccountId"], how="left")
            .filter(c("VersionId").isNull() | c("_reach").isNull())
            .join(symbols, on="AccountId", how="left")
            .select(*KEYS, "AccountId", "Symbol",
                    F.when(c("VersionId").isNull(), F.lit("no_version"))
                     .otherwise(F.lit("no_line")).alias("Reason")))


def position_values(presented: DataFrame) -> DataFrame:
    """Value of each statutory position, without its account rows."""
    return (presented.filter(c("Id").isNotNull() & (c("Account") == ""))
            .groupBy(*KEYS, "Id").agg(F.sum("Value").cast("decimal(38,6)").alias("Value")))


def thin_cap_restatement(tables: LedgerTables) -> DataFrame:
    """Each position of every past report beside its value under the newest mappings.

    Only snapshots with an account whose newest mapping differs from the one in force then
    are computed anew; all others keep their values.
    """
    run = ThinCapRun(tables, all_snapshots(tables), every_snapshot=True)
    newest = newest_mappings(tables.trial_balance_map_entries).select("AccountId", c("VersionId").alias("_newest"))
    affected = (run.versions.join(newest, on="AccountId", how="inner")
                .filter(~c("VersionId").eqNullSafe(c("_newest"))).select(*KEYS).distinct()).checkpoint()
    restated = (position_values(RestatedRun(tables, affected).presented).withColumnRenamed("Value", "_restated")
                .join(affected.withColumn("_affected", F.lit(True)), on=KEYS, how="inner"))
    both = position_values(run.presented).join(restated, on=[*KEYS, "Id"], how="left")
    value = F.when(c("_affected"), c("_restated")).otherwise(c("Value")).cast("decimal(38,6)")
    return both.select(*KEYS, "Id", "Value", value.alias("Restated"), (value - c("Value")).cast("decimal(38,6)").alias("Difference"))


def thin_cap_period_change(presented: DataFrame) -> DataFrame:
    """Change of each position's value against the tenant's previous snapshot."""
    values = position_values(presented)
    stamps = presented.select(*KEYS).distinct()
    w = Window.partitionBy("TenantId").orderBy("CreateDate")
    steps = stamps.withColumn("PreviousCreateDate", F.lag("CreateDate").over(w))
    prev = values.select("TenantId", c("CreateDate").alias("PreviousCreateDate"), "Id",
                         c("Value").alias("_prev"))
    return (values.join(steps, on=KEYS, how="inner")
            .join(prev, on=["TenantId", "PreviousCreateDate", "Id"], how="left")
            .select(*KEYS, "Id", "PreviousCreateDate", "Value",
                    F.when(c("PreviousCreateDate").isNotNull(),
                           c("Value") - F.coalesce(c("_prev"), F.lit(0)))
                     .cast("decimal(38,6)").alias("Change")))


def chart_of_accounts_rollup(tables: LedgerTables) -> DataFrame:
    """Net balance (debit minus credit) of every account and everything beneath it, per snapshot.

    Balances are summed per (snapshot, account path) first; each path total
    is then credited to all its ancestor paths (prefix explode + equi-join),
    so no account x descendant product is formed.  Accounts are expanded to
    snapshots by a join on ``TenantId`` with the (small) snapshot list.
    """
    accounts = tables.accounts
    owners = accounts.select(c("Id").alias("AccountId"), "TenantId", "Node")
    payloads = tables.enova_amounts.select(c("Id").alias("EnovaAmountId"), "Data")
    per_payload = (TB.parse_trial_balance(payloads.withColumnRenamed("EnovaAmountId", "Id"))
                   .groupBy(c("Id").alias("EnovaAmountId"))
                   .agg(F.sum(F.coalesce(c("SaldoWn"), F.lit(0)) - F.coalesce(c("SaldoMa"), F.lit(0)))
                        .alias("_net")))
    rows = (tables.trial_balance_amounts.join(owners, on="AccountId", how="inner")
            .filter(valid_snapshot())
            .join(per_payload, on="EnovaAmountId", how="left"))
    keyed = rows.withColumn("_path", paths.path_key(c("Node")))
    by_path = (keyed.filter(c("_path").isNotNull())
               .groupBy(*KEYS, "_path")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.coalesce(c("_net"), F.lit(0))).alias("_s")))
    under = (by_path.select(*KEYS, F.explode(paths.ancestor_keys(c("_path"))).alias("_path"), "_n", "_s")
             .groupBy(*KEYS, "_path").agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s")))
    own_null = (keyed.filter(c("_path").isNull())
                .groupBy(*KEYS, "AccountId")
                .agg(F.count(F.lit(1)).alias("_n0"), F.sum(F.coalesce(c("_net"), F.lit(0))).alias("_s0")))
    snapshots = rows.select(*KEYS).distinct()
    per_account = (accounts.select(c("Id").alias("AccountId"), "TenantId", "Symbol",
                                   paths.path_key(c("Node")).alias("_path"))
                   .join(snapshots, on="TenantId", how="inner"))
    return (per_account
            .join(under, on=[*KEYS, "_path"], how="left")
            .join(own_null, on=[*KEYS, "AccountId"], how="left")
            .select("TenantId", "CreateDate", "AccountId", "Symbol",
                    F.coalesce(c("_s"), c("_s0"), F.lit(0)).cast("decimal(38,2)").alias("Balance"),
                    F.coalesce(c("_n"), c("_n0"), F.lit(0)).cast("bigint").alias("Rows")))


def mapping_changes_between(versions: DataFrame, first, second) -> DataFrame:
    """Accounts whose mapping version in force differs between two times."""
    a = TB.mapping_as_of(versions, first).select(
        "AccountId", c("Id").alias("IdAtS1"), c("MapEntryId").alias("MapEntryIdAtS1"))
    b = TB.mapping_as_of(versions, second).select(
        "AccountId", c("Id").alias("IdAtS2"), c("MapEntryId").alias("MapEntryIdAtS2"))
    return (a.alias("a").join(b.alias("b"), F.expr("a.AccountId <=> b.AccountId"), "full")
            .filter(~c("IdAtS1").eqNullSafe(c("IdAtS2")))
            .select(F.coalesce("a.AccountId", "b.AccountId").alias("AccountId"), "IdAtS1", "MapEntryIdAtS1", "IdAtS2", "MapEntryIdAtS2"))


def repaired_snapshots(tables: LedgerTables, gap: str = "1 minute") -> DataFrame:
    """Balance rows with the snapshot they belong to: rows imported soon after others join theirs.

    A tenant's stamp at most ``gap`` after the one before it continues that one's snapshot,
    which is named after its earliest stamp.  Of an account's rows in one snapshot those of
    its latest stamp stay, as a new import replaces the old.
    """
    owners = tables.accounts.select(c("Id").alias("AccountId"), "TenantId")
    rows = tables.trial_balance_amounts.join(owners, on="AccountId", how="inner").filter(valid_snapshot())
    along = Window.partitionBy("TenantId").orderBy("CreateDate")
    goes_on = c("CreateDate") <= F.lag("CreateDate").over(along) + F.expr(f"interval {gap}")
    snapshots = (rows.select(*KEYS).distinct()
                 .withColumn("_start", F.when(~F.coalesce(goes_on, F.lit(False)), c("CreateDate")))
                 .select(*KEYS, F.max("_start").over(along).alias("SnapshotDate")))
    dated = rows.join(snapshots, on=KEYS, how="inner")
    latest = dated.groupBy("SnapshotDate", "AccountId").agg(F.max("CreateDate").alias("CreateDate"))
    return (dated.join(latest, on=["SnapshotDate", "AccountId", "CreateDate"], how="left_semi")
            .select("TenantId", "SnapshotDate", "AccountId", "EnovaAmountId", c("CreateDate").alias("ImportDate")))


def mapping_proposals(tables: LedgerTables, at) -> DataFrame:
    """Report lines for accounts without a mapping, as other tenants map accounts of the same symbol.

    Tenants are counted once per symbol and line, and a tenant's own mappings are taken off
    again, so accounts never meet each other in pairs.
    """
    leaves = (TB.leaf_accounts(TB.tenant_accounts(tables.accounts)).filter(c("TenantId").isNotNull())
              .select("TenantId", c("Id").alias("AccountId"), "Symbol", fold(c("Symbol")).alias("_symbol")))
    versions = TB.mapping_as_of(tables.trial_balance_map_entries, at).select("AccountId", "MapEntryId")
    mapped = (leaves.join(versions, on="AccountId", how="inner").join(TB.mapping_elements(tables.map_entries), on="MapEntryId", how="inner")
              .filter(c("Strona").isNotNull() & c("TreeNodeId").isNotNull()))
    line = ["_symbol", "Strona", "TreeNodeId"]
    by_tenant = mapped.filter(c("_symbol").isNotNull()).select(*line, "TenantId").distinct()
    everywhere = by_tenant.groupBy(*line).agg(F.count(F.lit(1)).alias("_all"))
    proposed = (leaves.join(mapped.select("AccountId").distinct(), on="AccountId", how="left_anti")
                .join(everywhere, on="_symbol", how="left")
                .join(by_tenant.withColumn("_own", F.lit(1)), on=[*line, "TenantId"], how="left")
                .withColumn("Tenants", F.coalesce(c("_all"), F.lit(0)) - F.coalesce(c("_own"), F.lit(0))))
    found = F.max("Tenants").over(Window.partitionBy("AccountId")) > 0
    order = Window.partitionBy("AccountId", "Strona").orderBy(c("Tenants").desc())
    some = (proposed.filter(c("Tenants") > 0)
            .select("TenantId", "AccountId", "Symbol", "Strona", "TreeNodeId", "Tenants", F.rank().over(order).alias("Rank")))
    none = (proposed.withColumn("_found", found).filter(~c("_found")).select("TenantId", "AccountId", "Symbol").distinct()
            .select("*", F.lit(None).cast("string").alias("Strona"), F.lit(None).cast("int").alias("TreeNodeId"),
                    F.lit(0).cast("bigint").alias("Tenants"), F.lit(None).cast("int").alias("Rank")))
    return some.unionByName(none)
