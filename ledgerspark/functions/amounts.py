"""Exact decimal arithmetic for pro-rata splits, VAT and exchange rates.

Money is ``decimal(18,2)``.  A position's share of its statement total is the
natural ``decimal(38,20)`` quotient; ``amount x share`` is then typed
``decimal(38,6)`` by Spark, so every split amount is rounded half away from
zero to six places and then to two - the same double rounding the source
system performs.  Nothing here goes through a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
SHARE = T.DecimalType(38, 20)
FX_RATE = T.DecimalType(18, 4)

def share_or_one(share: Column) -> Column:
    """A missing share means the whole amount."""
    return F.coalesce(share, F.lit(Decimal(1)).cast(SHARE))


def prorate(amount: Column, share: Column) -> Column:
    """``round(amount x coalesce(share, 1), 2)`` as money; NULL amount stays NULL."""
    return F.round(amount.cast(MONEY) * share_or_one(share), 2).cast(MONEY)


def vat_from_gross(gross: Column, rate: Decimal) -> Column:
    """VAT contained in a gross amount: ``gross x r / (1 + r)`` kept to 8 places, then 2."""
    r = F.lit(rate).cast(T.DecimalType(2, 2))
    one_plus = F.lit(Decimal(1) + rate).cast(T.DecimalType(3, 2))
    return F.round(gross.cast(MONEY) * r / one_plus, 2).cast(MONEY)


def implied_rate(book: Column, amount: Column, null_on_zero: bool = False) -> Column:
    """``|book / amount|`` rounded half away from zero to four places.

    Dividing by a zero amount raises (ANSI), as the source system does;
    ``null_on_zero=True`` gives no rate instead.
    """
    book, amount = book.cast(MONEY), amount.cast(MONEY)
    rate = F.try_divide(book, amount) if null_on_zero else book / amount
    return F.abs(F.round(rate, 4)).cast(FX_RATE)


def money_text(amount: Column) -> Column:
    """``|amount|`` as plain text with two decimals and a dot (``61.50``)."""
    return F.abs(amount.cast(MONEY)).cast("string")
