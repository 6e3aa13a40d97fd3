"""Thin-cap report tree: subtotals, roll-up, statutory positions, presentation.

The report tree is a small, fixed dimension (a few dozen lines).  It is
broadcast after a bounded size check; every snapshot gets every line by an
equi-join on ``ReportId`` against that broadcast, never by a cartesian product.
Descendant sums use a prefix equi-join on pre-aggregated per-path totals
instead of the theta join "c is under p", which Spark could only run as a
nested loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions import paths
from ledgerspark.functions.text import fold, is_blank, text_equals
from ledgerspark.operators.documents import json_document, report_envelope
from ledgerspark.operators.joins import broadcast_if_small
from ledgerspark.operators.trial_balance import THIN_CAP_REPORTS

c = F.col
SUBTOTAL_BALANCE = T.DecimalType(32, 2)
REPORT_VALUE = T.DecimalType(38, 6)

#: Line left out of the report (off-balance); its children stay.
EXCLUDED_LINES = (202,)
#: The tree root line, which is not reported itself.
ROOT_LINE = 1
#: Id of the top debt-financing-cost line.
DEBT_COST_LINE = 336
#: Report id of the thin-cap report document.
THIN_CAP_REPORT = 22

ANY, SUBTOTAL, ACCOUNT, DEBT_COST = "any", "subtotal", "account", "debt_cost_line"

#: Statutory thin-cap positions, tried in this order: (position, line label, row kind).
#: ``subtotal`` rows have an empty or NULL symbol, ``account`` rows a non-empty one;
#: ``debt_cost_line`` also requires the line id ``DEBT_COST_LINE``.  Labels compare
#: ignoring case and trailing spaces; inner double spaces are part of the label.
POSITION_RULES: list[tuple[int, str, str]] = [
    (1, "LIMIT | Thin cap", ANY),
    (2, "Koszty finansowania dłużnego", DEBT_COST),
    (3, "Odsetki  zapłacone", SUBTOTAL),
    (4, "Odsetki  zapłacone", ACCOUNT),
    (5, "Odsetki uznane za zapłacone (w tym skapitalizowane)", SUBTOTAL),
    (6, "Odsetki uznane za zapłacone (w tym skapitalizowane)", ACCOUNT),
    (7, "Odsetki ujęte w wartości ŚT lub WNiP - odsetkowa część odpisu amortyzacyjnego", SUBTOTAL),
    (8, "Odsetki ujęte w wartości ŚT lub WNiP - odsetkowa część odpisu amortyzacyjnego", ACCOUNT),
    (9, "Opłaty", SUBTOTAL),
    (10, "Opłaty", ACCOUNT),
    (11, "Prowizje", SUBTOTAL),
    (12, "Prowizje", ACCOUNT),
    (13, "Premie", SUBTOTAL),
    (14, "Premie", ACCOUNT),
    (15, "Inne koszty związane z finansowaniem", SUBTOTAL),
    (16, "Inne koszty związane z finansowaniem", ACCOUNT),
    (17, "Część odsetkowa raty leasingowej", SUBTOTAL),
    (18, "Część odsetkowa raty leasingowej", ACCOUNT),
    (19, "Kary i opłaty za opóźnienie w spłacie zobowiązań", SUBTOTAL),
    (20, "Kary i opłaty za opóźnienie w spłacie zobowiązań", ACCOUNT),
    (21, "Koszty zabezpieczenia zobowiązań", SUBTOTAL),
    (22, "Koszty zabezpieczenia zobowiązań", ACCOUNT),
    (23, "Różnice kursowe od odsetek zapłaconych i uznanych za zapłacone", SUBTOTAL),
    (24, "Różnice kursowe od odsetek zapłaconych i uznanych za zapłacone", ACCOUNT),
    (25, "Przychody finansowania dłużnego", SUBTOTAL),
    (26, "Przychody finansowania dłużnego", ACCOUNT),
    (27, "Odsetki  otrzymane", SUBTOTAL),
    (28, "Odsetki  otrzymane", ACCOUNT),
    (29, "Odsetki uznane za otrzymane (również skapitalizowane)", SUBTOTAL),
    (30, "Odsetki uznane za otrzymane (również skapitalizowane)", ACCOUNT),
    (31, "Inne przychody równoważne ekonomicznie odsetkom odpowiadające kosztom finansowania dłużnego", SUBTOTAL),
    (32, "Inne przychody równoważne ekonomicznie odsetkom odpowiadające kosztom finansowania dłużnego", ACCOUNT),
    (33, "Różnice kursowe od odsetek otrzymanych i uznanych za otrzymane", SUBTOTAL),
    (34, "Różnice kursowe od odsetek otrzymanych i uznanych za otrzymane", ACCOUNT),
    (35, "Nadwyżka kosztów finansowania dłużnego", SUBTOTAL),
    (36, "Nadwyżka kosztów finansowania dłużnego", ACCOUNT),
    (37, "EBITDA", ANY),
    (38, "Przychody podatkowe", ANY),
    (39, "Odsetkowe przychody podatkowe", SUBTOTAL),
    (40, "Odsetkowe przychody podatkowe", ACCOUNT),
    (41, "Koszty podatkowe", ANY),
    (42, "Amortyzacja", SUBTOTAL),
    (43, "Amortyzacja", ACCOUNT),
    (44, "Koszty finansowania dłużnego ", SUBTOTAL),
    (45, "Koszty finansowania dłużnego ", ACCOUNT),
]

#: Positions shown without their line label (account rows of labelled subtotals).
UNLABELLED_POSITIONS = [p for p in range(4, 37, 2)] + [43, 45]


# --------------------------------------------------------------------------- tree

def report_tree(tree_nodes: DataFrame, report_ids=THIN_CAP_REPORTS,
                excluded=EXCLUDED_LINES) -> DataFrame:
    """Lines of the thin-cap report trees, with canonical parent path."""
    return (tree_nodes.filter(c("ReportId").isin(list(report_ids)) & ~c("Id").isin(list(excluded)))
            .select("Id", "ReportId", "Node", paths.parent_key(c("Node")).alias("ParentNode"),
                    "ReportNode", "Description", "IsNegative"))


def with_subtotals(positions: DataFrame, keys: list[str]) -> DataFrame:
    """Account rows plus one subtotal row (account 0, empty symbol and name) per report line."""
    group = [*keys, "Id", "IsNegative", "Description", "ReportNode"]
    subtotals = (positions.groupBy(*group).agg(F.sum("Saldo").alias("Saldo"))
                 .select(*keys, "Id", F.lit(0).cast("bigint").alias("AccountId"),
                         F.lit("").alias("Symbol"), F.lit("").alias("Name"), "Description",
                         "IsNegative", "ReportNode", "Saldo"))
    cols = [*keys, "Id", "AccountId", "Symbol", "Name", "Description", "IsNegative",
            "ReportNode", "Saldo"]
    return (positions.select(*cols).unionByName(subtotals.select(*cols))
            .withColumn("Saldo", c("Saldo").cast(SUBTOTAL_BALANCE)))


def lines_per_snapshot(lines: DataFrame, snapshots: DataFrame | None, keys: list[str],
                       report_ids=THIN_CAP_REPORTS) -> DataFrame:
    """Every report line for every snapshot.

    Each snapshot row is expanded to one row per report id (a generator, not a
    join) and then equi-joined on ``ReportId`` with the size-checked broadcast
    tree.  With no snapshots, the lines themselves.
    """
    if snapshots is None or not keys:
        return lines
    per_report = snapshots.select(
        *keys, F.explode(F.array(*[F.lit(r) for r in report_ids])).alias("ReportId"))
    return per_report.join(broadcast_if_small(lines), on="ReportId", how="inner")


def fill_report_tree(lines: DataFrame, subtotals: DataFrame, keys: list[str],
                     snapshots: DataFrame | None = None,
                     report_ids=THIN_CAP_REPORTS) -> DataFrame:
    """Subtotal and account rows under every line; a line without any gets one zero row.

    Lines meet their rows through an inner join (a line carrying very many
    account rows can be split by adaptive execution), and lines without rows
    are added by an anti join against the subtotal rows (empty ``Symbol``):
    every line with rows has one, so that side holds a handful of rows per
    line whatever the number of accounts.
    """
    base = lines_per_snapshot(lines, snapshots, keys, report_ids).select(
        *keys, "Id", "Node", "ReportNode", "Description", "IsNegative")
    rows = subtotals.select(*keys, "Id", "Symbol", "Name", "Saldo")
    filled = base.join(rows, on=[*keys, "Id"], how="inner")
    has_rows = subtotals.filter(c("Symbol") == "").select(*keys, "Id")
    empty = (base.join(has_rows, on=[*keys, "Id"], how="left_anti")
             .select(*base.columns, F.lit(None).cast("string").alias("Symbol"),
                     F.lit(None).cast("string").alias("Name"),
                     F.lit(0).cast(SUBTOTAL_BALANCE).alias("Saldo")))
    return filled.select(*base.columns, "Symbol", "Name", "Saldo").unionByName(empty)


def descendant_totals(filled: DataFrame, keys: list[str]) -> DataFrame:
    """Count and balance sum of the rows at or under each path, per snapshot.

    Rows are first summed per (snapshot, path); each path total is then
    credited to every ancestor path by exploding the path's prefixes.
    """
    per_path = (filled.filter(c("ReportNode").isNotNull())
                .groupBy(*keys, paths.path_key(c("ReportNode")).alias("_path"))
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("Saldo").alias("_s")))
    return (per_path.select(*keys, F.explode(paths.ancestor_keys(c("_path"))).alias("_anc"),
                            "_n", "_s")
            .groupBy(*keys, "_anc")
            .agg(F.sum("_n").alias("n"), F.sum("_s").alias("sc")))


def descendant_pairs(lines: DataFrame) -> DataFrame:
    """(top line, line at or under its aggregation path) pairs of the report trees."""
    top = (lines.filter(paths.depth(c("Node")) == 1)
           .select(c("Id").alias("TopId"), paths.path_key(c("ReportNode")).alias("_anc")))
    under = lines.select(c("Id").alias("DescendantId"),
                         F.explode(paths.ancestor_keys(c("ReportNode"))).alias("_anc"))
    return top.join(under, on="_anc", how="inner").select("TopId", "DescendantId").distinct()


def rollup_report(filled: DataFrame, keys: list[str], multiply_top_lines: bool = True) -> DataFrame:
    """Value of each report row group (root line excluded).

    For a group of ``k`` rows with balance sum ``sp``: a top line (its Node's
    parent is the root) with ``n`` rows summing to ``sc`` at or under its
    aggregation path gets ``sp x max(n, 1)`` when ``sp`` is not zero, else
    ``k x sc / 2``; other lines get ``sp``, or NULL when ``sp`` is zero.
    ``multiply_top_lines=False`` reports a top line's own non-zero balance
    ``sp`` as it is, without the factor ``n``.
    """
    group = ["Id", "Node", "ReportNode", "Description", "Symbol", "Name", "IsNegative"]
    groups = (filled.filter(c("Id") != ROOT_LINE)
              .groupBy(*keys, *group)
              .agg(F.count(F.lit(1)).alias("k"), F.sum("Saldo").alias("sp"))
              .withColumn("_anc", F.when(paths.depth(c("Node")) == 1,
                                         paths.path_key(c("ReportNode")))))
    desc = descendant_totals(filled, keys)
    joined = groups.join(desc, on=[*keys, "_anc"], how="left")
    n = F.coalesce(c("n"), F.lit(0))
    factor = F.greatest(n, F.lit(1)) if multiply_top_lines else F.lit(1)
    value = (F.when(c("sp") != 0, c("sp") * factor)
              .otherwise(c("k") * c("sc") / F.lit(2)))
    return joined.select(*keys, *group, value.cast(REPORT_VALUE).alias("SaldoCount"))


# --------------------------------------------------------------------------- presentation

def _rule_matches(kind: str, label: str) -> Column:
    cond = F.coalesce(text_equals(c("Description"), label), F.lit(False))
    if kind == DEBT_COST:
        return cond & F.coalesce(c("Id") == DEBT_COST_LINE, F.lit(False))
    if kind == SUBTOTAL:
        return cond & is_blank(c("Symbol"))
    if kind == ACCOUNT:
        return cond & ~is_blank(c("Symbol"))
    return cond


def position_id(rules=POSITION_RULES) -> Column:
    out = None
    for pos, label, kind in rules:
        cond = _rule_matches(kind, label)
        out = F.when(cond, F.lit(pos)) if out is None else out.when(cond, F.lit(pos))
    return out.cast("int")


def classify_positions(rows: DataFrame) -> DataFrame:
    """Adds ``PositionId``: the first matching statutory position rule, else NULL."""
    return rows.withColumn("PositionId", position_id())


def present_report(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Output shape of the report rows: blank labels on account rows, signed values."""
    pid = c("PositionId")
    value = F.when(c("IsNegative"), -c("SaldoCount")).otherwise(c("SaldoCount"))
    return rows.select(
        *keys, "Node", pid.alias("Id"),
        F.when(pid.isin(UNLABELLED_POSITIONS), F.lit("")).otherwise(c("Description"))
         .alias("Description"),
        F.coalesce(value, F.lit(0)).cast(REPORT_VALUE).alias("Value"),
        F.coalesce(c("Symbol"), F.lit("")).alias("Account"),
        F.coalesce(c("Name"), F.lit("")).alias("Name"))


def tree_order() -> list[Column]:
    """Depth-first by display path (levels as integers), then Name ignoring case."""
    return [paths.sort_key(c("Node")), fold(c("Name"))]


def order_tree(rows: DataFrame) -> DataFrame:
    """Report rows in document order: a subtotal precedes its accounts (ties in any order)."""
    return rows.orderBy(*tree_order())


def report_documents(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Thin-cap document (``ReportId`` 22) per ``keys`` group.

    Members ``Id`` (omitted when NULL), ``Description``, ``Value``,
    ``Account``, ``Name``.  With no keys, one row - or none when there are no
    report rows.
    """
    doc = json_document(rows, ["Id", "Description", "Value", "Account", "Name"], tree_order(), keys)
    return report_envelope(doc, THIN_CAP_REPORT, keep_empty=False)
