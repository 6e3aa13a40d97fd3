"""Jobs over bank statements: postings, their rule-by-rule views and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import postings as P
from ledgerspark.operators.allocation import ID, allocation_shares as _allocation_shares
from ledgerspark.operators.allocation import document_totals as _document_totals
from ledgerspark.plans import bank_reports as R
from ledgerspark.plans.bank_postings import (bank_postings as _bank_postings, coded_pairs,
                                             posting_rows, statement_pairs)
from ledgerspark.plans.incremental import postings_table, repost_window
from ledgerspark.plans.posting_files import read_posting_files, write_posting_files
from ledgerspark.plans.posting_run import post_with_quarantine
from ledgerspark.session import work_dir
from ledgerspark.sources.tables import LedgerTables

c = F.col


def _tables(spark: SparkSession, folder: str) -> LedgerTables:
    return LedgerTables.from_path(spark, folder)


def bank_postings(spark: SparkSession, folder: str, private_vat: str = P.PRIVATE_VAT,
                  private_route: str = P.PRIVATE_ROUTE, null_on_zero: bool = False) -> DataFrame:
    """Purchase-register import rows of every statement, in import order."""
    return _bank_postings(_tables(spark, folder), private_vat=private_vat,
                          private_route=private_route, null_on_zero=null_on_zero)


def attach_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Statement pairs: statement x position x accountant record x key-account record."""
    return statement_pairs(_tables(spark, folder)).select(
        ID, "EnovaId", "PositionAmount", "CostAccountId", "DeferredAccountId",
        "DimensionAccountantId", "ExpenditureTypeId")


def lookup_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Statement pairs with the twelve code lists attached."""
    return coded_pairs(_tables(spark, folder)).select(
        ID, "PositionAmount", "CostAccount", "DeferredAccount", "CostCenterEnovaId",
        "CountryEnovaId", "CustomerEnovaId", "ExpenditureType", "VatRate", "VehiclePlate",
        "VehicleType", "CreditorNumber", c("ProjectCodeId").alias("ProjectId"))


def document_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Position total and position count per statement id."""
    return _document_totals(_tables(spark, folder).dimensions_controlling)


def allocation_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each cost position's share of its statement's position total."""
    return _allocation_shares(_tables(spark, folder).dimensions_controlling)


def _amount_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return statement_pairs(_tables(spark, folder)).transform(P.with_amounts)


def allocate_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Payment amount and currency of each pair, split pro rata."""
    return _amount_pairs(spark, folder).select(
        ID, "PositionAmount", "PlatnosciKwotaAmount", "PlatnosciKwotaWaluta")


def book_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Book-currency (PLN) amount of each pair, split pro rata."""
    return _amount_pairs(spark, folder).select(ID, "PositionAmount", "PlatnosciKwotaKsiegi")


def effective_fx_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Stated or implied exchange rate of each pair."""
    return _amount_pairs(spark, folder).transform(P.with_fx_rate).select(
        ID, "PositionAmount", "PlatnosciKurs")


def split_vat(spark: SparkSession, folder: str) -> DataFrame:
    """Gross, VAT and net of each coded pair at its invoice's VAT rate."""
    return (coded_pairs(_tables(spark, folder)).transform(P.with_amounts).transform(P.with_vat)
            .select(ID, "PositionAmount", "Rate", "Gross", "VAT", "Net"))


def posting_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Payment text, posting description and document number of each pair."""
    return statement_pairs(_tables(spark, folder)).transform(P.with_texts).select(
        ID, "PositionAmount", "PlatnosciOpis", "Opis", "OpisAnalitycznyOpis", "NumerDokumentu")


def posting_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt, register, document, operation and VAT dates of each pair."""
    return statement_pairs(_tables(spark, folder)).transform(P.with_dates).select(
        ID, "PositionAmount", "DataWplywu", "DataEwidencji", "DataDokumentu", "DataOperacji",
        "VatDate")


def posting_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Analytic features of each coded pair."""
    return coded_pairs(_tables(spark, folder)).transform(P.with_attributes).select(
        ID, "OpisAnalitycznyFeaturesMPKID", "OpisAnalitycznyFeaturesProject",
        "OpisAnalitycznyFeaturesKrajID", "OpisAnalitycznyFeaturesKlientID",
        "OpisAnalitycznyFeaturesDescription", "OpisAnalitycznyFeaturesRefaktura",
        "OpisAnalitycznyFeaturesSamochodTyp", "OpisAnalitycznyFeaturesSamochodNrRej",
        "OpisAnalitycznyFeaturesLiczbaosob")


def resolve_counterparty(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor or employee each coded pair is booked against."""
    return coded_pairs(_tables(spark, folder)).transform(P.with_counterparty).select(
        ID, "PodmiotClass", "PodmiotKod", "FeaturesPracownik")


def payment_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Payable/receivable class, method and due date of each pair."""
    return (statement_pairs(_tables(spark, folder)).transform(P.with_amounts)
            .transform(P.with_texts).transform(P.with_dates).transform(P.with_payment_terms)
            .select(ID, "PositionAmount", "PlatnosciClass", "PlatnosciSposobZaplatyNazwa",
                    "PlatnosciTermin"))


def format_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Import texts of the payment and book amounts of each pair."""
    return (_amount_pairs(spark, folder).transform(P.with_amount_texts)
            .select(ID, "PositionAmount", c("PlatnosciKwotaText").alias("PlatnosciKwota"),
                    c("PlatnosciKwotaKsiegiText").alias("PlatnosciKwotaKsiegi")))


def vat_register(spark: SparkSession, folder: str) -> DataFrame:
    """VAT-register block of each coded pair."""
    return (coded_pairs(_tables(spark, folder)).transform(P.with_amounts).transform(P.with_vat)
            .transform(P.with_dates).transform(P.with_vat_register)
            .select(ID, "PositionAmount", "NagEwidencjiVATElementyClass",
                    "NagEwidencjiVATElementyDefinicjaStawkiKod", "NagEwidencjiVATElementyNetto",
                    "NagEwidencjiVATElementyVAT", "NagEwidencjiVATElementyRodzaj",
                    "NagEwidencjiVATElementyOdliczenia",
                    "WorkersEwidencjaVATNagEwidencjiVATDataZaewidencjonowania"))


def route_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger account(s) each coded pair posts to."""
    return coded_pairs(_tables(spark, folder)).transform(P.route_postings).select(
        ID, "PositionAmount", "ExpenditureType", "Route", "RoutedAccount")


def ledger_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Side, account symbol and amount of each routed posting."""
    return (coded_pairs(_tables(spark, folder)).transform(P.with_amounts).transform(P.with_vat)
            .transform(P.route_postings).transform(P.with_ledger_entry)
            .select(ID, "PositionAmount", "Route", "OpisAnalitycznyWymiar",
                    "OpisAnalitycznySymbol", "OpisAnalitycznyKwota",
                    "OpisAnalitycznyKwotaDodatkowa"))


def document_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Additional document number and import key of each coded pair."""
    return (coded_pairs(_tables(spark, folder)).transform(P.with_texts)
            .transform(P.with_dates).transform(P.with_counterparty)
            .transform(P.with_document_keys).select(ID, "NumerDodatkowy", "Klucz"))


def vat_register_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Net and VAT of the purchase register per VAT month and rate."""
    return R.vat_register_summary(posting_rows(_tables(spark, folder)))


def posting_account_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Posted amounts per ledger account, side and register month."""
    return R.posting_account_turnover(posting_rows(_tables(spark, folder)))


def counterparty_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Net posted spend per counterparty and document year."""
    return R.counterparty_spend(posting_rows(_tables(spark, folder)))


def duplicate_posting_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Import keys shared by postings of different statements."""
    return R.duplicate_posting_keys(posting_rows(_tables(spark, folder)))


def fx_exposure_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign-currency payments and book value per currency and month."""
    return R.fx_exposure_by_currency(_amount_pairs(spark, folder))


def unallocated_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Statements that have no cost position yet."""
    t = _tables(spark, folder)
    return R.unallocated_statements(t.bank_statement_details, t.dimensions_controlling,
                                    t.dimensions_accountant, t.dimensions_key_account)


def allocation_rounding_residue(spark: SparkSession, folder: str) -> DataFrame:
    """Rounding drift of the split position amounts per statement."""
    t = _tables(spark, folder)
    return R.allocation_rounding_residue(t.bank_statement_details, t.dimensions_controlling)


def approx_distinct_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct vendors and employees paid per month."""
    t = _tables(spark, folder)
    return R.approx_distinct_counterparties(t.bank_statement_details, t.dimensions_accountant)


def payment_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of payment sizes per original currency."""
    return R.payment_amount_quantiles(_tables(spark, folder).bank_statement_details)


def cost_account_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested cost account for unallocated (and held-out) statements."""
    from ledgerspark.plans.suggestion import cost_account_suggestion as _suggest
    return _suggest(_tables(spark, folder))


def input_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of orphan, NULL-keyed, repeated or multiplying rows and unreadable payloads."""
    from ledgerspark.plans.quality import input_quality_report as _quality
    return _quality(_tables(spark, folder))


def bank_postings_incremental(spark: SparkSession, folder: str, table_root: str,
                              start, end) -> DataFrame:
    """Re-posts the statements paid in ``[start, end)`` into the stored postings at
    ``table_root``, rewriting only the months they touch, and returns the table."""
    repost_window(_tables(spark, folder), table_root, start, end)
    return postings_table(spark, table_root).read()


def posting_export_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Writes one import file per register month and returns all rows as read back."""
    root = root or work_dir(spark, "posting-files")
    write_posting_files(posting_rows(_tables(spark, folder)), root)
    return read_posting_files(spark, root)


def posting_run_with_quarantine(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Posts what can be posted, sets the rest aside, and accounts for every statement."""
    return post_with_quarantine(_tables(spark, folder), root or work_dir(spark, "posting-run"))


def duplicate_invoice_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor invoices that more than one bank statement pays."""
    t = _tables(spark, folder)
    return R.duplicate_invoice_payments(t.bank_statement_details, t.dimensions_accountant)


def deferred_cost_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Release of deferred costs by deferred account, cost account and month.

    Fails if a statement's positions total zero, as no share of it can be told.
    """
    t = _tables(spark, folder)
    zero = (_document_totals(t.dimensions_controlling).filter(c("DocumentAmount") == 0)
            .join(t.bank_statement_details, on=ID, how="left_semi").first())
    if zero:
        raise ZeroDivisionError(f"division by zero: the positions of statement {zero[ID]} total zero")
    return R.deferred_cost_schedule(coded_pairs(t).transform(P.with_amounts).transform(P.with_vat).transform(P.route_postings))


def posting_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Import documents per key and statement with row counts and totals."""
    return R.posting_documents(posting_rows(_tables(spark, folder)))


def position_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Statements whose positions do not add up to their original amount."""
    t = _tables(spark, folder)
    return R.position_total_mismatch(t.bank_statement_details, t.dimensions_controlling)


def ledger_account_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Debits, credits and running balance of every ledger account per bank statement."""
    return R.ledger_account_statement(posting_rows(_tables(spark, folder)))


def posting_corrections(spark: SparkSession, folder: str, imported: DataFrame) -> DataFrame:
    """Rows to withdraw from the postings imported earlier, and rows to add."""
    t = _tables(spark, folder)
    return R.posting_corrections(imported, posting_rows(t), _document_totals(t.dimensions_controlling))
