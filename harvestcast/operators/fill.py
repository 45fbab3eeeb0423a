"""Gap fills for keyed weekly series.

Every fill is a column expression over windows partitioned by the series
keys, so a whole panel is filled with one shuffle on the keys, and the series
of one key is never larger than its number of weeks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_window(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def trailing_mean(x, keys, order, n: int = 4) -> Column:
    """Mean of the non-null values among the ``n`` rows before this one."""
    return F.avg(_col(x)).over(series_window(keys, order).rowsBetween(-n, -1))


def fill_trailing(x, keys, order, n: int = 4) -> Column:
    """Null becomes the mean of the observed values of the previous ``n`` rows.

    The window reads the raw column, so fills never feed later fills.
    """
    return F.coalesce(_col(x), trailing_mean(x, keys, order, n))


def fill_centered(x, keys, order, half: int = 2, side: int = 4) -> Column:
    """Centred mean of rows -half..+half, else the average of the trailing and
    leading means over ``side`` rows (null unless both exist)."""
    w = series_window(keys, order)
    x = _col(x)
    centred = F.avg(x).over(w.rowsBetween(-half, half))
    back = F.avg(x).over(w.rowsBetween(-side, 0))
    ahead = F.avg(x).over(w.rowsBetween(0, side))
    return F.coalesce(x, centred, (back + ahead) / 2)


def group_median(x, groups: Sequence) -> Column:
    """Interpolated median of ``x`` over an unordered group window."""
    return F.median(_col(x)).over(Window.partitionBy(*groups))


def fill_forward_backward(x, keys, order) -> Column:
    """Latest non-null value at or before the row; leading gaps take the
    series' earliest non-null value."""
    w = series_window(keys, order)
    x = _col(x)
    carried = F.last(x, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    earliest = F.first(x, ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return F.coalesce(carried, earliest)


def fill_cascade(df: DataFrame, raw: str, keys, order: str, season, out: str,
                 source: str | None = None, trailing_rows: int = 4,
                 median_label: str = "median") -> DataFrame:
    """The trailing -> seasonal -> key-median cascade, as a DataFrame step.

    ``out`` receives the filled column; ``source`` (optional) the name of the
    step that supplied it: observed, trailing, seasonal or ``median_label``.
    Seasonal medians read raw values; the key median reads the values left
    after the first two steps.  All three steps share the key partitioning.
    """
    keys = list(keys)
    season_col = _col(season)
    t, s = f"_{out}_t", f"_{out}_s"
    df = (df.withColumn("_season", season_col)
          .withColumn(t, fill_trailing(raw, keys, order, trailing_rows))
          .withColumn(s, F.coalesce(F.col(t), group_median(raw, [*keys, "_season"])))
          .withColumn(out, F.coalesce(F.col(s), group_median(s, keys))))
    if source:
        df = df.withColumn(source, F.when(F.col(raw).isNotNull(), "observed")
                           .when(F.col(t).isNotNull(), "trailing")
                           .when(F.col(s).isNotNull(), "seasonal")
                           .when(F.col(out).isNotNull(), median_label))
    return df.drop(t, s, "_season")
