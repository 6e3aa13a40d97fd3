"""Bank postings pipeline: statements -> purchase-register import rows.

``posting_rows`` is the unordered bag of import rows (also used by the
streaming job); ``bank_postings`` adds the import order.  Both are lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators import postings as P
from ledgerspark.operators.allocation import ID, document_totals
from ledgerspark.sources.tables import LedgerTables


def statement_pairs(tables: LedgerTables, statements: DataFrame | None = None,
                    null_on_zero: bool = False) -> DataFrame:
    """Statement pairs without code lists."""
    controlling = tables.dimensions_controlling
    return P.attach_dimensions(
        tables.bank_statement_details if statements is None else statements,
        controlling, tables.dimensions_accountant, tables.dimensions_key_account,
        document_totals(controlling), null_on_zero)


def coded_pairs(tables: LedgerTables, statements: DataFrame | None = None,
                null_on_zero: bool = False) -> DataFrame:
    """Statement pairs with the twelve code lists attached."""
    return P.lookup_codes(statement_pairs(tables, statements, null_on_zero), tables.ledger_codes)


def derive_pair_columns(pairs: DataFrame, private_vat: str = P.PRIVATE_VAT,
                        null_on_zero: bool = False) -> DataFrame:
    """Every per-pair business rule, in dependency order (one fused projection)."""
    return (pairs.transform(P.with_amounts)
                 .transform(P.with_fx_rate, null_on_zero)
                 .transform(P.with_vat)
                 .transform(P.with_texts)
                 .transform(P.with_dates)
                 .transform(P.with_attributes)
                 .transform(P.with_counterparty)
                 .transform(P.with_payment_terms)
                 .transform(P.with_amount_texts)
                 .transform(P.with_vat_register, private_vat)
                 .transform(P.with_document_keys))


def posting_rows(tables: LedgerTables, statements: DataFrame | None = None,
                 private_vat: str = P.PRIVATE_VAT, private_route: str = P.PRIVATE_ROUTE,
                 null_on_zero: bool = False) -> DataFrame:
    """Unordered import rows of the given statements (all statements by default).

    Expenses of type ``private_vat`` get no VAT block, deferred ones of type
    ``private_route`` are also posted to their cost account.  With
    ``null_on_zero`` a zero position total or payment amount gives no share or
    no rate; otherwise it fails the job.
    """
    return (derive_pair_columns(coded_pairs(tables, statements, null_on_zero), private_vat, null_on_zero)
            .transform(P.route_postings, private_route)
            .transform(P.with_ledger_entry)
            .transform(P.posting_columns))


def order_postings(rows: DataFrame) -> DataFrame:
    """Import order: statement id, then document date.

    A row hash breaks ties so that the range partitioning of the sort can
    split a statement with very many rows across tasks.
    """
    return rows.orderBy(F.col(ID).asc(), F.col("DataDokumentu").asc(),
                        F.xxhash64(*P.POSTING_COLUMN_NAMES).asc())


def bank_postings(tables: LedgerTables, **options) -> DataFrame:
    """All import rows in import order, with the options of :func:`posting_rows`."""
    return order_postings(posting_rows(tables, **options))
