"""Bank-statement postings: from statement pairs to purchase-register rows.

A *pair* is one bank statement combined with one of its cost positions, one of
its accountant (invoice) records and its key-account (expense) record; a
missing part contributes one NULL-filled match, so a statement with ``p``
positions, ``a`` accountant and ``k`` key-account records gives
``max(p,1) x max(a,1) x max(k,1)`` pairs.  Code lists then attach account
numbers, VAT rates, vehicles and so on.  Each ``with_*`` function below adds
the columns of one business rule to a DataFrame of (coded) pairs; they are pure
column expressions and fuse into one code-generated stage.

Physical shape: statement-level records (statement + accountant + key account,
at most a few rows per statement) are joined to the positions with an *inner*
join, and statements without positions are added back through a left join
with the per-statement totals.  An inner join lets adaptive execution split
the partition of a statement that carries a large share of all positions; a
left outer join from statements could not split that (preserved-side) skew.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions.amounts import (MONEY, implied_rate, money_text, prorate,
                                           vat_from_gross)
from ledgerspark.functions.text import (concat_text, is_blank, left, text_in, text_is,
                                        text_length)
from ledgerspark.operators.allocation import (ID, document_totals, salted_position_join,
                                              with_share)
from ledgerspark.operators.joins import MAX_BROADCAST_ROWS

c = F.col

#: Currency of the books.
HOME_CURRENCY = "PLN"
#: VAT rate labels of the VAT-rate code list and the rate each stands for.
VAT_RATES = {"23%": Decimal("0.23"), "8%": Decimal("0.08"), "5%": Decimal("0.05")}
#: Expense-type label of business expenses (booked against a vendor when one is known).
BUSINESS = "sluzbowy"
#: Expense-type label whose VAT block is blanked.
PRIVATE_VAT = "prywatny"
#: Expense-type label that is also posted to the cost account when deferred.
PRIVATE_ROUTE = "prywatne"
#: Ledger account of every non-business posting.
EMPLOYEE_ACCOUNT = "100-01"
#: Vehicle-type label that means "nothing chosen".
NO_VEHICLE_TYPE = "Brak wyboru"

ACCOUNTANT_COLUMNS = {
    "DimensionAccountantId": "DimensionAccountantId",
    "VatRateId": "VatRateId",
    "CreditorId": "CreditorId",
    "PostingDescription": "PostingDescription",
    "DocumentNumber": "DocumentNumber",
    "VatDate": "AccountantVatDate",
    "InvoiceIssueDate": "InvoiceIssueDate",
    "AmountInOriginalCurrency": "AmountInOriginalCurrency",
    "OriginalCurrency": "AccountantCurrency",
    "AmountInPln": "AmountInPln",
    "ExchangeRate": "ExchangeRate",
}

# --------------------------------------------------------------------------- pairs

def statement_records(statements: DataFrame, accountant: DataFrame,
                      key_account: DataFrame) -> DataFrame:
    """Statements with their key-account and accountant records (left joins).

    A NULL ``EnovaId`` matches nothing; key-account records of unknown
    ``EnovaId`` and accountant records of unknown statements drop out.
    """
    da = accountant.select(c(ID), *[c(k).alias(v) for k, v in ACCOUNTANT_COLUMNS.items()])
    # Statements without an EnovaId match nothing.  The second condition only deals them out
    # by their own id, as NULL keys would all hash to one partition.
    same = ((c("s.EnovaId") == c("k.EnovaId")) & (F.coalesce(c("s.EnovaId"), c(f"s.{ID}")) == c("k.EnovaId")))
    expenses = [f"k.{name}" for name in key_account.columns if name != "EnovaId"]
    return (statements.alias("s").join(key_account.alias("k"), same, "left").select("s.*", *expenses)
            .join(da, on=ID, how="left"))


def attach_dimensions(statements: DataFrame, controlling: DataFrame, accountant: DataFrame,
                      key_account: DataFrame, totals: DataFrame | None = None,
                      null_on_zero: bool = False) -> DataFrame:
    """All statement pairs with their position share (``Percentage``).

    Positions of unknown or NULL statement ids appear nowhere.  Statement
    records are joined with their totals first (one row each); those with
    positions meet them through a salted join that spreads a statement with
    very many positions over many tasks, and those without are kept with
    NULL position columns.  ``null_on_zero`` gives the positions of a zero
    total no share (the whole amount) instead of failing.
    """
    if totals is None:
        totals = document_totals(controlling)
    records = statement_records(statements.filter(c(ID).isNotNull()), accountant, key_account)
    flagged = records.join(totals.select(ID, "DocumentAmount", F.lit(True).alias("_allocated")),
                           on=ID, how="left")
    allocated = flagged.filter(c("_allocated").isNotNull()).drop("_allocated")
    positions = controlling.filter(c(ID).isNotNull()).drop("DocumentAmount")
    matched = with_share(salted_position_join(allocated, positions, totals, how="inner"), null_on_zero)
    unmatched = flagged.filter(c("_allocated").isNull()).drop("_allocated", "DocumentAmount")
    for name, dtype in [("CostAccountId", T.LongType()), ("DeferredAccountId", T.LongType()),
                        ("ExpenseDate", T.TimestampNTZType()), ("PositionAmount", MONEY),
                        ("DocumentAmount", T.DecimalType(28, 2)),
                        ("Percentage", T.DecimalType(38, 20))]:
        unmatched = unmatched.withColumn(name, F.lit(None).cast(dtype))
    return matched.unionByName(unmatched)


# --------------------------------------------------------------------------- code lists

#: (code list, referencing pair column, {code column: output column}).  CostTypes
#: and Projects add no text, but a code row listed twice still doubles pairs.
CODE_LOOKUPS = [
    ("CostAccounts", "CostAccountId", {"Number": "CostAccount"}),
    ("CostCenters", "CostCenterId", {"EnovaId": "CostCenterEnovaId"}),
    ("CostTypes", "CostTypeId", {}),
    ("Countries", "CountryId", {"EnovaId": "CountryEnovaId"}),
    ("DeferredAccounts", "DeferredAccountId", {"Number": "DeferredAccount"}),
    ("ExpenditureTypes", "ExpenditureTypeId", {"Name": "ExpenditureType"}),
    ("Projects", "ProjectId", {"Id": "ProjectCodeId"}),
    ("Customers", "CustomerId", {"EnovaId": "CustomerEnovaId"}),
    ("VatRates", "VatRateId", {"Name": "VatRate"}),
    ("Vehicles", "VehicleId", {"Name": "VehiclePlate"}),
    ("VehicleTypes", "VehicleTypeId", {"Name": "VehicleType"}),
    ("Creditors", "CreditorId", {"Number": "CreditorNumber"}),
]


def code_list(codes: DataFrame, dimension: str, columns: dict[str, str]) -> DataFrame:
    """One code list: its ``Id`` as the lookup key and the requested columns renamed."""
    key = f"_code_{dimension}"
    return (codes.filter(c("Dimension") == F.lit(dimension))
            .select(c("Id").alias(key), *[c(k).alias(v) for k, v in columns.items()]))


def lookup_codes(pairs: DataFrame, codes: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Left-joins the twelve code lists, each found by (Dimension, Id).

    Each list is filtered to its dimension before the join, so a broadcast
    ships only that list.  A list is broadcast when it has at most
    ``MAX_BROADCAST_ROWS`` rows (all are counted in one aggregation); a longer one
    is joined by a shuffle on the code id, without changing the joins of the others.
    """
    names = [dimension for dimension, _, _ in CODE_LOOKUPS]
    if broadcast is None:
        counts = codes.filter(c("Dimension").isin(names)).groupBy("Dimension").count().collect()
        long = {r["Dimension"] for r in counts if r["count"] > MAX_BROADCAST_ROWS}
    else:
        long = set() if broadcast else set(names)
    out = pairs
    for dimension, fk, columns in CODE_LOOKUPS:
        lst = code_list(codes, dimension, columns)
        if dimension not in long:
            lst = F.broadcast(lst)
        key = f"_code_{dimension}"
        out = out.join(lst, out[fk] == lst[key], "left").drop(key)
    return out


# --------------------------------------------------------------------------- amounts

def with_amounts(df: DataFrame) -> DataFrame:
    """Payment amount and currency, and the book (PLN) amount, split pro rata."""
    share = c("Percentage")
    has_da_amount = c("AmountInOriginalCurrency").isNotNull()
    cur = F.coalesce(c("AccountantCurrency"), c("OriginalCurrency"))
    foreign = F.coalesce(~text_in(cur, [HOME_CURRENCY]), F.lit(False))
    book = (F.when(foreign & c("AmountInPln").isNotNull(), prorate(c("AmountInPln"), share))
            .when(foreign & c("Amount").isNotNull(), prorate(c("Amount"), share))
            .otherwise(prorate(F.coalesce(c("AmountInOriginalCurrency"),
                                          c("OriginalCurrencyAmount")), share)))
    return df.select(
        "*",
        F.when(has_da_amount, prorate(c("AmountInOriginalCurrency"), share))
         .otherwise(prorate(c("OriginalCurrencyAmount"), share)).alias("PlatnosciKwotaAmount"),
        F.when(has_da_amount, c("AccountantCurrency"))
         .otherwise(c("OriginalCurrency")).alias("PlatnosciKwotaWaluta"),
        book.alias("PlatnosciKwotaKsiegi"))


def with_fx_rate(df: DataFrame, null_on_zero: bool = False) -> DataFrame:
    """Stated exchange rate, else ``|book / payment amount|`` to four places."""
    return df.withColumn("PlatnosciKurs", F.coalesce(
        c("ExchangeRate"),
        implied_rate(c("PlatnosciKwotaKsiegi"), c("PlatnosciKwotaAmount"), null_on_zero)))


def with_vat(df: DataFrame, rates: dict[str, Decimal] = VAT_RATES) -> DataFrame:
    """Gross, VAT (at the invoice's rate) and net amounts of each pair."""
    gross = prorate(F.coalesce(c("AmountInPln"), c("DocumentAmount"), c("Amount")), c("Percentage"))
    vat = None
    for label, rate in rates.items():
        cond = text_is(c("VatRate"), label)
        vat = F.when(cond, vat_from_gross(gross, rate)) if vat is None else vat.when(
            cond, vat_from_gross(gross, rate))
    vat = vat.otherwise(F.lit(Decimal("0.00")).cast(MONEY))
    return (df.withColumn("Rate", c("VatRate"))
              .withColumn("Gross", gross)
              .withColumn("VAT", vat)
              .withColumn("Net", (c("PlatnosciKwotaKsiegi") - c("VAT")).cast(MONEY)))


# --------------------------------------------------------------------------- texts and dates

def with_texts(df: DataFrame) -> DataFrame:
    """Payment text, posting description and document number."""
    payment_text = F.when(text_length(c("Description")) > 60, left(c("Description"), 60)) \
                    .otherwise(c("Description"))
    opis = (F.when(~is_blank(c("PostingDescription")), c("PostingDescription"))
             .when(~is_blank(c("Comment")), c("Comment"))
             .otherwise(payment_text))
    opis = left(F.coalesce(opis, c("Comment")), 80)
    return df.select(
        "*",
        payment_text.alias("PlatnosciOpis"),
        opis.alias("Opis"),
        opis.alias("OpisAnalitycznyOpis"),
        F.when(~is_blank(c("DocumentNumber")), c("DocumentNumber"))
         .otherwise(c("NumberOfDocument")).alias("NumerDokumentu"))


def with_dates(df: DataFrame) -> DataFrame:
    """Receipt, register, document, operation and VAT dates."""
    doc_date = F.coalesce(c("InvoiceIssueDate"), c("PaymentDate"))
    return df.select(
        "*",
        c("PaymentDate").alias("DataWplywu"),
        c("PaymentDate").alias("DataEwidencji"),
        doc_date.alias("DataDokumentu"),
        doc_date.alias("DataOperacji"),
        F.coalesce(c("AccountantVatDate"), c("PaymentDate")).alias("VatDate"))


def with_attributes(df: DataFrame) -> DataFrame:
    """Analytic features: cost centre, project, country, customer, vehicle, head count."""
    return df.select(
        "*",
        c("CostCenterEnovaId").alias("OpisAnalitycznyFeaturesMPKID"),
        c("ProjectName").alias("OpisAnalitycznyFeaturesProject"),
        c("CountryEnovaId").alias("OpisAnalitycznyFeaturesKrajID"),
        c("CustomerEnovaId").alias("OpisAnalitycznyFeaturesKlientID"),
        c("Comment").alias("OpisAnalitycznyFeaturesDescription"),
        F.when(F.coalesce(c("IsReinvoiced"), F.lit(False)), F.lit("true"))
         .otherwise(F.lit("false")).alias("OpisAnalitycznyFeaturesRefaktura"),
        F.when(~text_is(c("VehicleType"), NO_VEHICLE_TYPE), c("VehicleType"))
         .alias("OpisAnalitycznyFeaturesSamochodTyp"),
        F.coalesce(c("VehiclePlateNumber"), c("VehiclePlate"))
         .alias("OpisAnalitycznyFeaturesSamochodNrRej"),
        c("NumberOfPeople").alias("OpisAnalitycznyFeaturesLiczbaosob"))


def with_counterparty(df: DataFrame) -> DataFrame:
    """Vendor (creditor) for business expenses with a creditor, else the employee."""
    business = text_is(c("ExpenditureType"), BUSINESS)
    vendor = c("CreditorNumber").isNotNull() & business
    return df.select(
        "*",
        F.when(vendor, F.lit("Kontrahent")).otherwise(F.lit("Pracownik")).alias("PodmiotClass"),
        F.when(vendor, c("CreditorNumber")).otherwise(c("AccountNumber")).alias("PodmiotKod"),
        F.when(business, c("AccountNumber")).alias("FeaturesPracownik"))


def with_payment_terms(df: DataFrame) -> DataFrame:
    """Payable or receivable, transfer, due on the document date (when there is a text)."""
    has_text = c("PlatnosciOpis").isNotNull()
    return df.select(
        "*",
        F.when(has_text, F.when(c("PlatnosciKwotaKsiegi") > 0, F.lit("Zobowiazanie"))
                          .otherwise(F.lit("Naleznosc"))).alias("PlatnosciClass"),
        F.when(has_text, F.lit("Przelew")).alias("PlatnosciSposobZaplatyNazwa"),
        F.when(has_text, c("DataDokumentu")).alias("PlatnosciTermin"))


def with_amount_texts(df: DataFrame) -> DataFrame:
    """Import text of the payment and book amounts (``61.50``, ``100,00EUR``, ``61,50``)."""
    amount = money_text(c("PlatnosciKwotaAmount"))
    cur = c("PlatnosciKwotaWaluta")
    return df.select(
        "*",
        F.when(text_is(cur, HOME_CURRENCY), amount)
         .when(cur.isNull(), F.lit(None).cast("string"))
         .otherwise(concat_text(F.translate(amount, ".", ","), cur))
         .alias("PlatnosciKwotaText"),
        F.translate(money_text(c("PlatnosciKwotaKsiegi")), ".", ",")
         .alias("PlatnosciKwotaKsiegiText"))


def with_vat_register(df: DataFrame, private: str = PRIVATE_VAT) -> DataFrame:
    """VAT-register block, blanked for expenses of type ``private`` and for a missing rate."""
    masked = text_is(c("ExpenditureType"), private) | c("Rate").isNull()
    has_net = c("Net").isNotNull()

    def keep(col: Column) -> Column:
        return F.when(~masked, col)

    return df.select(
        "*",
        keep(F.when(has_net, F.lit("ElemEwidencjiVATZakup"))).alias("NagEwidencjiVATElementyClass"),
        keep(c("Rate")).alias("NagEwidencjiVATElementyDefinicjaStawkiKod"),
        keep(c("Net")).alias("NagEwidencjiVATElementyNetto"),
        keep(c("VAT")).alias("NagEwidencjiVATElementyVAT"),
        keep(F.when(has_net, F.lit("Usługi"))).alias("NagEwidencjiVATElementyRodzaj"),
        keep(F.when(has_net, F.lit("Tak"))).alias("NagEwidencjiVATElementyOdliczenia"),
        keep(c("VatDate")).alias("WorkersEwidencjaVATNagEwidencjiVATDataZaewidencjonowania"))


# --------------------------------------------------------------------------- routing

def route_postings(df: DataFrame, private: str = PRIVATE_ROUTE) -> DataFrame:
    """One row per ledger account a pair posts to.

    ``deferred`` to its deferred-cost account when it has one; ``cost`` to its
    cost account when it has none, or when the expense type is
    ``private`` (so a deferred private pair posts twice).  One generator pass, no
    union of two scans.
    """
    deferred = c("DeferredAccount").isNotNull()
    cost = (~deferred) | text_is(c("ExpenditureType"), private)
    routes = F.array(
        F.struct(F.lit("deferred").alias("Route"), c("DeferredAccount").alias("RoutedAccount"),
                 deferred.alias("keep")),
        F.struct(F.lit("cost").alias("Route"), c("CostAccount").alias("RoutedAccount"),
                 cost.alias("keep")))
    return (df.withColumn("_route", F.explode(F.filter(routes, lambda r: r["keep"])))
              .withColumn("Route", c("_route.Route"))
              .withColumn("RoutedAccount", c("_route.RoutedAccount"))
              .drop("_route"))


def with_ledger_entry(df: DataFrame) -> DataFrame:
    """Ledger side, account symbol and absolute amount of a routed posting."""
    net = c("Net")
    return df.select(
        "*",
        F.when(net > 0, F.lit("wn")).otherwise(F.lit("ma")).alias("OpisAnalitycznyWymiar"),
        F.when(text_is(c("ExpenditureType"), BUSINESS), c("RoutedAccount"))
         .otherwise(F.lit(EMPLOYEE_ACCOUNT)).alias("OpisAnalitycznySymbol"),
        F.abs(net).cast(MONEY).alias("OpisAnalitycznyKwota"),
        F.abs(net).cast(MONEY).alias("OpisAnalitycznyKwotaDodatkowa"))


def day_number(ts: Column) -> Column:
    """Days since 1900-01-01, plus one from noon on (the source's datetime-to-number rounding)."""
    return (F.datediff(F.to_date(ts), F.lit("1900-01-01").cast("date"))
            + F.when(F.hour(ts) >= 12, 1).otherwise(0))


def with_document_keys(df: DataFrame) -> DataFrame:
    """Additional document number and the import de-duplication key."""
    extra = concat_text(left(c("NumerDokumentu"), 26), F.lit(" "), c(ID).cast("string"))
    return (df.withColumn("NumerDodatkowy", extra)
              .withColumn("Klucz", concat_text(c("NumerDokumentu"), c("NumerDodatkowy"),
                                               c("PodmiotKod"),
                                               day_number(c("DataDokumentu")).cast("string"))))


# --------------------------------------------------------------------------- output

#: Output columns of the posting rows, in order, with their source column
#: (a quoted value is a constant).
POSTING_COLUMNS = [
    ("Class", "'ZakupEwidencja'"),
    ("NumerDokumentu", "NumerDokumentu"),
    ("NumerDodatkowy", "NumerDodatkowy"),
    ("DataDokumentu", "DataDokumentu"),
    ("DataEwidencji", "DataEwidencji"),
    ("DataWplywu", "DataWplywu"),
    ("DataOperacji", "DataOperacji"),
    ("WorkersEwidencjaVATNagEwidencjiVATDataZaewidencjonowania", "WorkersEwidencjaVATNagEwidencjiVATDataZaewidencjonowania"),
    ("PodmiotClass", "PodmiotClass"),
    ("PodmiotKod", "PodmiotKod"),
    ("FeaturesPracownik", "FeaturesPracownik"),
    ("Opis", "Opis"),
    ("PlatnosciClass", "PlatnosciClass"),
    ("PlatnosciSposobZaplatyNazwa", "PlatnosciSposobZaplatyNazwa"),
    ("PlatnosciTermin", "PlatnosciTermin"),
    ("PlatnosciKwota", "PlatnosciKwotaText"),
    ("PlatnosciKwotaKsiegi", "PlatnosciKwotaKsiegiText"),
    ("PlatnosciKurs", "PlatnosciKurs"),
    ("PlatnosciOpis", "PlatnosciOpis"),
    ("NagEwidencjiVATElementyClass", "NagEwidencjiVATElementyClass"),
    ("NagEwidencjiVATElementyDefinicjaStawkiKod", "NagEwidencjiVATElementyDefinicjaStawkiKod"),
    ("NagEwidencjiVATElementyNetto", "NagEwidencjiVATElementyNetto"),
    ("NagEwidencjiVATElementyVAT", "NagEwidencjiVATElementyVAT"),
    ("NagEwidencjiVATElementyRodzaj", "NagEwidencjiVATElementyRodzaj"),
    ("NagEwidencjiVATElementyOdliczenia", "NagEwidencjiVATElementyOdliczenia"),
    ("OpisAnalitycznyClass", "'ElementOpisuEwidencji'"),
    ("OpisAnalitycznyWymiar", "OpisAnalitycznyWymiar"),
    ("OpisAnalitycznySymbol", "OpisAnalitycznySymbol"),
    ("OpisAnalitycznyKwota", "OpisAnalitycznyKwota"),
    ("OpisAnalitycznyKwotaDodatkowa", "OpisAnalitycznyKwotaDodatkowa"),
    ("OpisAnalitycznyOpis", "OpisAnalitycznyOpis"),
    ("OpisAnalitycznyFeaturesMPKID", "OpisAnalitycznyFeaturesMPKID"),
    ("OpisAnalitycznyFeaturesProject", "OpisAnalitycznyFeaturesProject"),
    ("OpisAnalitycznyFeaturesKrajID", "OpisAnalitycznyFeaturesKrajID"),
    ("OpisAnalitycznyFeaturesKlientID", "OpisAnalitycznyFeaturesKlientID"),
    ("OpisAnalitycznyFeaturesDescription", "OpisAnalitycznyFeaturesDescription"),
    ("OpisAnalitycznyFeaturesRefaktura", "OpisAnalitycznyFeaturesRefaktura"),
    ("OpisAnalitycznyFeaturesSamochodTyp", "OpisAnalitycznyFeaturesSamochodTyp"),
    ("OpisAnalitycznyFeaturesSamochodNrRej", "OpisAnalitycznyFeaturesSamochodNrRej"),
    ("OpisAnalitycznyFeaturesLiczbaosob", "OpisAnalitycznyFeaturesLiczbaosob"),
    ("BankStatementDetailId", "BankStatementDetailId"),
    ("Klucz", "Klucz"),
]

POSTING_COLUMN_NAMES = [name for name, _ in POSTING_COLUMNS]

#: Import columns that are no text.
_POSTING_TYPES = {
    **dict.fromkeys(["DataDokumentu", "DataEwidencji", "DataWplywu", "DataOperacji", "PlatnosciTermin",
                     "WorkersEwidencjaVATNagEwidencjiVATDataZaewidencjonowania"], T.TimestampNTZType()),
    "PlatnosciKurs": T.DecimalType(18, 4),
    **dict.fromkeys(["NagEwidencjiVATElementyNetto", "NagEwidencjiVATElementyVAT", "OpisAnalitycznyKwota",
                     "OpisAnalitycznyKwotaDodatkowa"], MONEY),
    **dict.fromkeys(["OpisAnalitycznyFeaturesMPKID", "OpisAnalitycznyFeaturesKrajID", "OpisAnalitycznyFeaturesKlientID", ID],
                    T.LongType()),
    "OpisAnalitycznyFeaturesLiczbaosob": T.IntegerType(),
}
POSTING_SCHEMA = T.StructType([T.StructField(n, _POSTING_TYPES.get(n, T.StringType())) for n in POSTING_COLUMN_NAMES])


def _source(src: str) -> Column:
    return F.lit(src[1:-1]) if src.startswith("'") else c(src)


def posting_columns(df: DataFrame) -> DataFrame:
    """Projects routed, fully derived pairs onto the 42 import columns."""
    return df.select(*[_source(src).alias(name) for name, src in POSTING_COLUMNS])
