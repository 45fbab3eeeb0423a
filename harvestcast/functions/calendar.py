"""Week and calendar expressions.

A week is keyed by its Monday.  Labels are ``YYYY-WW`` with the ISO week-year
and zero-padded ISO week number.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(d) -> Column:
    """Monday on or before the date."""
    return F.trunc(_col(d), "week")


def iso_year(d) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def iso_week(d) -> Column:
    return F.weekofyear(_col(d))


def week_label(d) -> Column:
    """ISO week-year, '-', two-digit ISO week."""
    return F.format_string("%04d-%02d", iso_year(d), iso_week(d))


def iso_week_monday(year, week) -> Column:
    """Monday of ISO week ``week`` of ISO year ``year`` (no range check)."""
    jan4 = F.make_date(_col(year), F.lit(1), F.lit(4))
    return F.date_add(F.trunc(jan4, "week"), (_col(week) - 1) * 7)


def iso_weeks_in_year(year) -> Column:
    """52 or 53: the ISO week number of 28 December."""
    return F.weekofyear(F.make_date(_col(year), F.lit(12), F.lit(28)))


def cyclical(x, period: float, fn: str) -> Column:
    arg = F.lit(2.0 * math.pi) * _col(x) / F.lit(float(period))
    return F.sin(arg) if fn == "sin" else F.cos(arg)


def calendar_columns(d, prefix: str = "") -> dict[str, Column]:
    """ISO week, calendar month, quarter and year, and the cyclical encodings.

    ``sin_week``/``cos_week`` use a period of 52, so ISO week 53 equals week 1.
    """
    d = _col(d)
    wk, mon = iso_week(d), F.month(d)
    return {
        f"{prefix}iso_week": wk,
        f"{prefix}month": mon,
        f"{prefix}quarter": F.quarter(d),
        f"{prefix}year": F.year(d),
        f"{prefix}sin_week": cyclical(wk, 52, "sin"),
        f"{prefix}cos_week": cyclical(wk, 52, "cos"),
        f"{prefix}sin_month": cyclical(mon, 12, "sin"),
        f"{prefix}cos_month": cyclical(mon, 12, "cos"),
    }
