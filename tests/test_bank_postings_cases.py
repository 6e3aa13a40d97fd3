"""Hand-worked bank postings cases: split, currency, VAT, counterparty, routing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from ledgerspark.plans.bank_postings import bank_postings, posting_rows
from tests.builders import NOON_FREE_DAY, code, ledger

CODES = [
    code("CostAccounts", 10, number="402-01"),
    code("DeferredAccounts", 20, number="640-01"),
    code("ExpenditureTypes", 1, name="sluzbowy"),
    code("ExpenditureTypes", 2, name="prywatny"),
    code("ExpenditureTypes", 3, name="prywatne"),
    code("ExpenditureTypes", 4, name="SLUZBOWY "),
    code("VatRates", 31, name="23%"),
    code("VatRates", 32, name="8%"),
    code("VatRates", 33, name=" 5%"),
    code("Creditors", 41, number="77"),
    code("VehicleTypes", 51, name="brak wyboru "),
]


def statement(sid, amount, enova=None, cur="PLN", orig=None, desc="Faktura", paid=NOON_FREE_DAY,
              account="P0042"):
    return {"BankStatementDetailId": sid, "EnovaId": enova, "PaymentDate": paid,
            "Description": desc, "AccountNumber": account, "Amount": amount, "Currency": "PLN",
            "OriginalCurrencyAmount": amount if orig is None else orig, "OriginalCurrency": cur}


def rows_of(tables, sid):
    return [r.asDict() for r in bank_postings(tables).filter(F.col("BankStatementDetailId") == sid)
            .collect()]


@pytest.fixture(scope="module")
def tables(spark):
    return ledger(
        spark,
        bank_statement_details=[
            statement(1, D("123.00"), enova=1001),
            statement(2, D("100.00")),
            statement(3, D("450.00"), cur="EUR", orig=D("100.00")),
            statement(4, D("-54.00"), enova=1004),
            statement(5, D("123.00"), enova=1005),
            statement(6, D("123.00"), enova=1006),
            statement(8, D("61.50"), enova=1008, paid=dt.datetime(2022, 1, 1, 12, 0),
                      desc="x" * 75),
        ],
        dimensions_key_account=[
            {"EnovaId": 1001, "ExpenditureTypeId": 1},
            {"EnovaId": 1004, "ExpenditureTypeId": 1},
            {"EnovaId": 1005, "ExpenditureTypeId": 2},
            {"EnovaId": 1006, "ExpenditureTypeId": 3},
            {"EnovaId": 1008, "ExpenditureTypeId": 4, "VehicleTypeId": 51, "Comment": "  "},
        ],
        dimensions_accountant=[
            {"DimensionAccountantId": 1, "BankStatementDetailId": 1, "VatRateId": 31,
             "CreditorId": 41, "DocumentNumber": "FV/1"},
            {"DimensionAccountantId": 4, "BankStatementDetailId": 4, "VatRateId": 32},
            {"DimensionAccountantId": 5, "BankStatementDetailId": 5, "VatRateId": 31},
            {"DimensionAccountantId": 6, "BankStatementDetailId": 6, "VatRateId": 31},
            {"DimensionAccountantId": 8, "BankStatementDetailId": 8, "VatRateId": 33,
             "CreditorId": 41, "DocumentNumber": "   ", "PostingDescription": ""},
            # an invoice record of a statement that does not exist
            {"DimensionAccountantId": 99, "BankStatementDetailId": 999, "VatRateId": 31},
        ],
        dimensions_controlling=[
            {"BankStatementDetailId": 1, "CostAccountId": 10, "PositionAmount": D("61.50")},
            {"BankStatementDetailId": 1, "DeferredAccountId": 20, "PositionAmount": D("61.50")},
            {"BankStatementDetailId": 2, "CostAccountId": 10, "PositionAmount": D("1.00")},
            {"BankStatementDetailId": 2, "CostAccountId": 10, "PositionAmount": D("1.00")},
            {"BankStatementDetailId": 2, "CostAccountId": 10, "PositionAmount": D("1.00")},
            {"BankStatementDetailId": 6, "DeferredAccountId": 20, "PositionAmount": D("123.00")},
            # positions of a missing statement and of no statement
            {"BankStatementDetailId": 998, "CostAccountId": 10, "PositionAmount": D("0.00")},
            {"BankStatementDetailId": None, "CostAccountId": 10, "PositionAmount": D("5.00")},
        ],
        ledger_codes=CODES,
    )


def test_business_expense_split_over_cost_and_deferred_account(tables):
    rows = rows_of(tables, 1)
    assert len(rows) == 2
    assert sorted(r["OpisAnalitycznySymbol"] for r in rows) == ["402-01", "640-01"]
    for r in rows:
        assert r["NagEwidencjiVATElementyVAT"] == D("11.50")
        assert r["NagEwidencjiVATElementyNetto"] == D("50.00")
        assert r["OpisAnalitycznyWymiar"] == "wn"
        assert r["PodmiotClass"] == "Kontrahent" and r["PodmiotKod"] == "77"
        assert r["FeaturesPracownik"] == "P0042"
        assert r["PlatnosciKwota"] == "61.50" and r["PlatnosciKwotaKsiegi"] == "61,50"
        assert r["PlatnosciKurs"] == D("1.0000")
        assert r["Klucz"] == "FV/1FV/1 17744560"
        assert r["NumerDodatkowy"] == "FV/1 1"
        assert r["PlatnosciClass"] == "Zobowiazanie"


def test_thirds_round_independently_and_no_rate_masks_vat(tables):
    rows = rows_of(tables, 2)
    assert [r["PlatnosciKwota"] for r in rows] == ["33.33"] * 3
    for r in rows:
        assert r["NagEwidencjiVATElementyClass"] is None
        assert r["NagEwidencjiVATElementyVAT"] is None
        assert r["WorkersEwidencjaVATNagEwidencjiVATDataZaewidencjonowania"] is None


def test_foreign_payment_without_any_record(tables):
    [r] = rows_of(tables, 3)
    assert r["PlatnosciKwota"] == "100,00EUR"
    assert r["PlatnosciKwotaKsiegi"] == "450,00"
    assert r["PlatnosciKurs"] == D("4.5000")
    assert r["PodmiotClass"] == "Pracownik" and r["PodmiotKod"] == "P0042"
    assert r["OpisAnalitycznySymbol"] == "100-01"


def test_refund_is_receivable_on_credit_side(tables):
    [r] = rows_of(tables, 4)
    assert r["NagEwidencjiVATElementyVAT"] == D("-4.00")
    assert r["NagEwidencjiVATElementyNetto"] == D("-50.00")
    assert r["PlatnosciClass"] == "Naleznosc"
    assert r["OpisAnalitycznyWymiar"] == "ma"
    assert r["OpisAnalitycznyKwota"] == D("50.00")
    assert r["OpisAnalitycznySymbol"] is None


def test_private_expense_posts_net_to_employee_account(tables):
    [r] = rows_of(tables, 5)
    assert r["NagEwidencjiVATElementyDefinicjaStawkiKod"] is None
    assert r["NagEwidencjiVATElementyVAT"] is None
    assert r["OpisAnalitycznyKwota"] == D("100.00")
    assert r["OpisAnalitycznySymbol"] == "100-01"
    assert r["FeaturesPracownik"] is None


def test_deferred_private_expense_is_posted_twice_with_vat(tables):
    rows = rows_of(tables, 6)
    assert len(rows) == 2
    assert rows[0] == rows[1]
    assert rows[0]["NagEwidencjiVATElementyVAT"] == D("23.00")


def test_labels_compare_ignoring_case_and_trailing_spaces(tables):
    [r] = rows_of(tables, 8)
    # 'SLUZBOWY ' counts as the business label; ' 5%' is not the 5% rate
    assert r["PodmiotClass"] == "Kontrahent"
    assert r["NagEwidencjiVATElementyVAT"] == D("0.00")
    assert r["NagEwidencjiVATElementyDefinicjaStawkiKod"] == " 5%"
    assert r["OpisAnalitycznyFeaturesSamochodTyp"] is None
    # blank document number falls back to the expense record's (absent) number
    assert r["NumerDokumentu"] is None
    assert r["NumerDodatkowy"] == " 8"
    # paid at noon: the day number rounds up
    assert r["Klucz"].endswith("7744561")
    assert r["PlatnosciOpis"] == "x" * 60
    # blank posting description and comment fall back to the payment text
    assert r["Opis"] == "x" * 60


def test_orphans_appear_nowhere(tables):
    ids = {r["BankStatementDetailId"] for r in posting_rows(tables).select("BankStatementDetailId")
           .collect()}
    assert ids == {1, 2, 3, 4, 5, 6, 8}


def test_zero_position_total_fails(spark):
    tables = ledger(
        spark,
        bank_statement_details=[statement(7, D("10.00"))],
        dimensions_controlling=[
            {"BankStatementDetailId": 7, "CostAccountId": 10, "PositionAmount": D("10.00")},
            {"BankStatementDetailId": 7, "CostAccountId": 10, "PositionAmount": D("-10.00")},
        ],
        ledger_codes=CODES,
    )
    with pytest.raises(ArithmeticException):
        bank_postings(tables).collect()


def test_zero_position_total_gives_whole_amount_on_request(spark):
    from ledgerspark.operators.allocation import with_share
    df = spark.createDataFrame([(D("10.00"), D("0.00"))],
                               "PositionAmount decimal(18,2), DocumentAmount decimal(28,2)")
    assert with_share(df, null_on_zero_total=True).first()["Percentage"] is None


def test_zero_divisors_and_private_labels_can_be_chosen(spark):
    tables = ledger(
        spark,
        bank_statement_details=[statement(7, D("10.00")), statement(9, D("123.00"), enova=1),
                                statement(11, D("5.00"), cur="EUR", orig=D("0.00"))],
        dimensions_key_account=[{"EnovaId": 1, "ExpenditureTypeId": 1}],
        dimensions_accountant=[{"DimensionAccountantId": 1, "BankStatementDetailId": 9, "VatRateId": 31}],
        dimensions_controlling=[
            {"BankStatementDetailId": 7, "CostAccountId": 10, "PositionAmount": D("10.00")},
            {"BankStatementDetailId": 7, "CostAccountId": 10, "PositionAmount": D("-10.00")},
            {"BankStatementDetailId": 9, "DeferredAccountId": 20, "PositionAmount": D("123.00")},
        ],
        ledger_codes=CODES,
    )
    rows = posting_rows(tables, private_vat="sluzbowy", private_route="sluzbowy", null_on_zero=True).collect()
    of = lambda sid: [r for r in rows if r["BankStatementDetailId"] == sid]
    assert [r["PlatnosciKwota"] for r in of(7)] == ["10.00", "10.00"]
    assert [r["PlatnosciKurs"] for r in of(11)] == [None]
    assert len(of(9)) == 2 and all(r["NagEwidencjiVATElementyVAT"] is None for r in of(9))
