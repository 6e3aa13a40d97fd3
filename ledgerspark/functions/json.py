"""Reading JSON payload columns exactly.

Payloads are parsed once into a VARIANT.  ``variant_get`` keeps numbers exact
(no detour through a double), reads numeric strings by value and raises on a
malformed number, matching the source system's typed JSON reads.  Text members
are unescaped; text over 4000 characters reads as NULL, as in the source
system's lax JSON path mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_JSON_TEXT = 4000


def parse(col: Column, row_id: Column) -> Column:
    """VARIANT of a JSON text; NULL for NULL or blank text.

    A payload that can't be read (cut off, a repeated member, beyond the size of
    a VARIANT) fails the job and names its row, as leaving it out would
    understate every report built on it.
    """
    unreadable = F.raise_error(F.concat(F.lit("unreadable JSON payload in row "),
                                        F.coalesce(row_id.cast("string"), F.lit("NULL"))))
    return F.coalesce(F.try_parse_json(col),
                      F.when(F.length(F.trim(col)) > 0, unreadable.cast("variant")))


def elements(doc: Column) -> Column:
    """Elements of a JSON array as ``array<variant>``; NULL when not an array."""
    return F.try_variant_get(doc, "$", "array<variant>")


def objects(doc: Column) -> Column:
    """A lone object as a one-element array, an array as its elements."""
    as_array = elements(doc)
    return F.when(as_array.isNotNull(), as_array).when(
        doc.isNotNull() & ~F.is_variant_null(doc), F.array(doc))


def member_path(name: str) -> str:
    return "$." + name if name.isidentifier() else "$['" + name.replace("'", "\\'") + "']"


def text_member(elem: Column, name: str) -> Column:
    value = F.variant_get(elem, member_path(name), "string")
    return F.when(F.length(value) <= MAX_JSON_TEXT, value)


def typed_member(elem: Column, name: str, data_type: str, row_id: Column | None = None) -> Column:
    """Member as a number of the given type; an int is read by value, so "5.0" is 5 and 5.7 fails the job."""
    if data_type != "int":
        return F.variant_get(elem, member_path(name), data_type)
    value = F.variant_get(elem, member_path(name), "decimal(38,18)")
    where = F.lit("") if row_id is None else F.concat(F.lit(" in row "), F.coalesce(row_id.cast("string"), F.lit("NULL")))
    fraction = F.raise_error(F.concat(F.lit(f"{name} is no whole number"), where))
    return F.when(value.isNull() | (value % 1 == 0), value.cast("int")).otherwise(fraction.cast("int"))
