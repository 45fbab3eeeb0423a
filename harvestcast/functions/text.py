"""Column expressions for cleaning typed-in text and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


WHITESPACE = " \t\n\r\f\u000b"


def strip_ws(c) -> Column:
    """Strip outer white space, tabs included (plain ``trim`` leaves tabs)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def squeeze_ws(c) -> Column:
    """Strip outer white space and collapse inner runs to one space."""
    return F.regexp_replace(strip_ws(c), r"\s+", " ")


def match_key(c) -> Column:
    """Case- and padding-insensitive form used to match typed names."""
    return F.lower(strip_ws(c))


NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def nan_to_null(c) -> Column:
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def finite_or_null(c) -> Column:
    """A double, with NaN and +/-infinity turned into null."""
    c = _col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))),
                  F.lit(None).cast("double")).otherwise(c)


def parse_number(c) -> Column:
    """Price text to a double: trimmed, thousands commas removed; junk is null.

    '-', empty text, 'NaN' and infinities all become null, as do numbers with a
    type letter ('45d'), which a plain cast would take.
    """
    txt = F.replace(strip_ws(c), F.lit(","), F.lit(""))
    return finite_or_null(F.when(txt.rlike(NUMBER), txt.try_cast("double")))


def positive_or_null(c) -> Column:
    c = _col(c)
    return F.when(c > 0, c)


def unit_divisor(unit) -> Column:
    """Kilograms in one quoted unit: Kg, 90Kg Bag, 50Kg Bag; others are null."""
    u = F.lower(strip_ws(unit))
    return (F.when(u == "kg", F.lit(1.0))
            .when(u == "90kg bag", F.lit(90.0))
            .when(u == "50kg bag", F.lit(50.0)))


def rint_round(c, places: int) -> Column:
    """Round half to even, as NumPy does (Spark's ``round`` is half-up)."""
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def safe_div(a, b) -> Column:
    """a / b, null when b is zero or either side is null."""
    return F.try_divide(_col(a), _col(b))
