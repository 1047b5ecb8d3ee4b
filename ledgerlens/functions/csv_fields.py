"""Column expressions that split and check CSV lines, all Spark built-ins.

A line is split into fields by one regular expression: comma-separated
fields, each optionally enclosed in double quotes with doubled quotes inside.
Every line is prefixed with a comma, so each field is matched together with
the comma before it and no match is ever empty (an empty first field is kept).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field with the comma before it: a quoted field that ends at a comma or
# the end of the line, or else any run of characters other than a comma. The
# possessive repeats (`++`, `*+`) keep no way back, so a field may be of any length.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_QUOTED = r'^"(?:[^"]++|"")*+"\z'
_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def drop_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """array<string> of the raw fields of a CSV line (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(raw: Column) -> Column:
    """A raw field as written, quotes removed; NULL when empty."""
    text = F.when(
        raw.rlike(_QUOTED),
        F.regexp_replace(F.regexp_extract(raw, r'(?s)^"(.*)"\z', 1), '""', '"'),
    ).otherwise(raw)
    return F.when(text != "", text)


def field_texts(fields: Column) -> Column:
    """array<string> of every field as written, quotes removed, NULL when empty."""
    return F.transform(fields, unquote)


def is_iso_date(text: Column) -> Column:
    """yyyy-MM-dd naming a real calendar day."""
    return F.coalesce(text.rlike(_ISO_DATE) & F.try_to_date(text, "yyyy-MM-dd").isNotNull(), F.lit(False))


def parse_date(text: Column) -> Column:
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_money(text: Column) -> Column:
    """A plain decimal number rounded half away from zero to cents, as DECIMAL(12,2).

    Rounding to cents depends only on the third decimal, so the text is cut
    after three decimals before it is cast: no digit string can be rounded
    twice. NULL when the text is not a plain decimal or does not fit.
    """
    plain = text.rlike(_PLAIN_DECIMAL)
    whole = F.regexp_extract(text, r"^(-?[0-9]+)", 1)
    frac = F.rpad(F.substring(F.regexp_extract(text, r"\.([0-9]+)\z", 1), 1, 3), 3, "0")
    cut = F.concat(whole, F.lit("."), frac).try_cast("decimal(38,3)")
    return F.when(plain, F.round(cut, 2).try_cast("decimal(12,2)"))
