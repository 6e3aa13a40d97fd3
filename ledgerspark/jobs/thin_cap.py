"""Jobs over charts of accounts, mapping versions, balance snapshots and the report tree.

Jobs of one snapshot take ``tenant_id`` and ``create_date``.  Left out, they
default to the snapshot with the most balance rows (ties: lowest tenant id,
then earliest stamp; one small aggregation); ``mapping_as_of`` defaults to the latest balance stamp
of any tenant and ``mapping_changes_between`` to the earliest and latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import report_tree as RT
from ledgerspark.operators import trial_balance as TB
from ledgerspark.plans import thin_cap as P
from ledgerspark.session import work_dir
from ledgerspark.sources.tables import LedgerTables
from ledgerspark.sources.versioned import publish

c = F.col
KEYS = TB.SNAPSHOT


def _tables(spark: SparkSession, folder: str) -> LedgerTables:
    return LedgerTables.from_path(spark, folder)


def default_snapshot(tables: LedgerTables):
    """(tenant, stamp) with the most balance rows; ties to the lowest tenant, earliest stamp."""
    owners = tables.accounts.select(c("Id").alias("AccountId"), "TenantId")
    row = (tables.trial_balance_amounts.join(owners, on="AccountId", how="inner")
           .filter(P.valid_snapshot())
           .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(c("n").desc(), "TenantId", "CreateDate").first())
    if row is None:
        raise ValueError("no balance snapshot in the tables")
    return row["TenantId"], row["CreateDate"]


def _run(spark, folder, tenant_id=None, create_date=None) -> tuple[P.ThinCapRun, int, object]:
    t = _tables(spark, folder)
    if tenant_id is None or create_date is None:
        dt, ds = default_snapshot(t)
        tenant_id = dt if tenant_id is None else tenant_id
        create_date = ds if create_date is None else create_date
    return P.ThinCapRun.single(t, tenant_id, create_date), tenant_id, create_date


def _stamps(tables: LedgerTables):
    row = tables.trial_balance_amounts.agg(F.min("CreateDate"), F.max("CreateDate")).first()
    return row[0], row[1]


def tenant_accounts(spark: SparkSession, folder: str, tenant_id: int | None = None) -> DataFrame:
    """Profit-and-loss accounts of a tenant (default: every tenant)."""
    return TB.tenant_accounts(_tables(spark, folder).accounts, tenant_id)


def leaf_accounts(spark: SparkSession, folder: str, tenant_id: int | None = None) -> DataFrame:
    """Profit-and-loss accounts without a profit-and-loss child (default: every tenant)."""
    return TB.leaf_accounts(TB.tenant_accounts(_tables(spark, folder).accounts, tenant_id))


def mapping_as_of(spark: SparkSession, folder: str, at=None) -> DataFrame:
    """Mapping version per account in force at ``at`` (default: the latest balance stamp)."""
    t = _tables(spark, folder)
    at = _stamps(t)[1] if at is None else at
    return TB.mapping_as_of(t.trial_balance_map_entries, at).select(
        "AccountId", "Id", "CreateDate", "MapEntryId")


def mapping_changes_between(spark: SparkSession, folder: str, first=None, second=None) -> DataFrame:
    """Accounts whose mapping version differs between two times (default: first and last stamp)."""
    t = _tables(spark, folder)
    lo, hi = _stamps(t)
    return P.mapping_changes_between(t.trial_balance_map_entries,
                                     lo if first is None else first,
                                     hi if second is None else second)


def current_mappings(spark: SparkSession, folder: str, tenant_id=None, create_date=None) -> DataFrame:
    """Mapping payload in force at the stamp for every leaf P&L account of the tenant."""
    run, tenant_id, create_date = _run(spark, folder, tenant_id, create_date)
    t = run.t
    leaves = TB.leaf_accounts(TB.tenant_accounts(t.accounts, tenant_id)).select(
        c("Id").alias("AccountId"), "TenantId", "Symbol")
    versions = TB.mapping_as_of(t.trial_balance_map_entries, create_date)
    payloads = t.map_entries.select(c("Id").alias("MapEntryId"), "Data")
    return (versions.join(leaves, on="AccountId", how="inner")
            .join(payloads, on="MapEntryId", how="inner")
            .select("TenantId", "AccountId", "Symbol", c("Id").alias("VersionId"),
                    "MapEntryId", "Data"))


def account_mappings(spark: SparkSession, folder: str, tenant_id=None, create_date=None) -> DataFrame:
    """(account, report line, side) rows of the mapping payloads in force."""
    current = current_mappings(spark, folder, tenant_id, create_date)
    elements = TB.mapping_elements(_tables(spark, folder).map_entries)
    return current.join(elements, on="MapEntryId", how="inner").select(
        "AccountId", "TreeNodeId", "Strona")


def parse_trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Turnover and balance figures of every stored balance payload."""
    return TB.parse_trial_balance(_tables(spark, folder).enova_amounts)


def unpivot_sides(spark: SparkSession, folder: str) -> DataFrame:
    """One row per non-zero debit or credit balance of every payload."""
    return TB.unpivot_sides(TB.parse_trial_balance(_tables(spark, folder).enova_amounts))


def balances_at(spark: SparkSession, folder: str, tenant_id=None, create_date=None) -> DataFrame:
    """Non-zero balances of the tenant's mapped leaf accounts in one snapshot."""
    run, _, _ = _run(spark, folder, tenant_id, create_date)
    return run.balances.select("AccountId", "EnovaAmountId", "Strona", "Saldo")


def side_balances(spark: SparkSession, folder: str, tenant_id=None, create_date=None) -> DataFrame:
    """Negated balances summed per account and report line."""
    run, _, _ = _run(spark, folder, tenant_id, create_date)
    return run.side_balances.select("AccountId", "TreeNodeId", "Saldo")


def describe_positions(spark: SparkSession, folder: str, tenant_id=None, create_date=None) -> DataFrame:
    """Account line balances with line attributes, symbol and name."""
    run, _, _ = _run(spark, folder, tenant_id, create_date)
    return run.positions.drop(*KEYS)


def with_subtotals(spark: SparkSession, folder: str, tenant_id=None, create_date=None) -> DataFrame:
    """Account line balances plus one subtotal per line."""
    run, _, _ = _run(spark, folder, tenant_id, create_date)
    return run.subtotals.drop(*KEYS)


def report_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the thin-cap report trees with parent paths."""
    return RT.report_tree(_tables(spark, folder).tree_nodes)


def descendant_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each top-level report line with every line at or under its aggregation path."""
    return RT.descendant_pairs(RT.report_tree(_tables(spark, folder).tree_nodes))


def fill_report_tree(spark: SparkSession, folder: str, tenant_id=None, create_date=None) -> DataFrame:
    """Every report line with its subtotal and account rows (zero when none)."""
    run, _, _ = _run(spark, folder, tenant_id, create_date)
    return run.filled.select("Id", "Node", "ReportNode", "Description", "IsNegative", "Symbol",
                             "Name", "Saldo")


def rollup_report(spark: SparkSession, folder: str, tenant_id=None, create_date=None) -> DataFrame:
    """Value of each report row group after the top-line roll-up."""
    run, _, _ = _run(spark, folder, tenant_id, create_date)
    return run.rolled.drop(*KEYS)


def classify_positions(spark: SparkSession, folder: str, tenant_id=None, create_date=None) -> DataFrame:
    """Statutory position of each report row."""
    run, _, _ = _run(spark, folder, tenant_id, create_date)
    return run.classified.select("Id", "Node", "Description", "Symbol", "PositionId")


def present_report(spark: SparkSession, folder: str, tenant_id=None, create_date=None) -> DataFrame:
    """Report rows in output shape."""
    run, _, _ = _run(spark, folder, tenant_id, create_date)
    return run.presented.drop(*KEYS)


def thin_cap_report(spark: SparkSession, folder: str, tenant_id=None, create_date=None) -> DataFrame:
    """Thin-cap report document (report 22) of one tenant and snapshot."""
    run, _, _ = _run(spark, folder, tenant_id, create_date)
    return RT.report_documents(run.presented.drop(*KEYS), [])


def _all(spark: SparkSession, folder: str) -> P.ThinCapRun:
    t = _tables(spark, folder)
    return P.ThinCapRun(t, P.all_snapshots(t), every_snapshot=True)


def thin_cap_reports_all(spark: SparkSession, folder: str) -> DataFrame:
    """Thin-cap report rows of every tenant and snapshot."""
    return _all(spark, folder).presented.select(
        *KEYS, "Node", "Id", "Description", "Value", "Account", "Name")


def thin_cap_reports_all_as_of(spark: SparkSession, folder: str, at=None, table_root: str | None = None) -> DataFrame:
    """Writes each tenant's report rows as the books stood at ``at`` (default: the latest balance stamp)."""
    t = _tables(spark, folder)
    run = P.ThinCapRun(t, P.latest_snapshots(t, _stamps(t)[1] if at is None else at).checkpoint())
    rows = run.presented.select(*KEYS, "Node", "Id", "Description", "Value", "Account", "Name")
    return publish(rows, table_root or work_dir(spark, "thin-cap-as-of"))


def thin_cap_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Every past report's positions under each account's newest mapping."""
    return P.thin_cap_restatement(_tables(spark, folder))


def thin_cap_documents_all(spark: SparkSession, folder: str) -> DataFrame:
    """Thin-cap report document of every tenant and snapshot."""
    return _all(spark, folder).documents


def thin_cap_period_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each position between a tenant's consecutive snapshots."""
    return P.thin_cap_period_change(_all(spark, folder).presented)


def trial_balance_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped balances per report line, tenant and snapshot (before roll-up)."""
    return P.trial_balance_by_line(_all(spark, folder))


def unmapped_balance_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf accounts with a balance that reach no thin-cap line, per snapshot."""
    return P.unmapped_balance_accounts(_all(spark, folder))


def chart_of_accounts_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Balance of every account including everything beneath it, per snapshot."""
    return P.chart_of_accounts_rollup(_tables(spark, folder))


def balance_snapshot_repair(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Writes the balance rows with late imports brought back into their snapshot."""
    return publish(P.repaired_snapshots(_tables(spark, folder)), table_root or work_dir(spark, "repaired-balances"))


def mapping_proposals(spark: SparkSession, folder: str, at=None) -> DataFrame:
    """Report lines proposed for unmapped accounts at ``at`` (default: the latest mapping version's date)."""
    t = _tables(spark, folder)
    return P.mapping_proposals(t, t.trial_balance_map_entries.agg(F.max("CreateDate")).first()[0] if at is None else at)
