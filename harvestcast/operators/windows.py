"""Row-offset window features for keyed weekly series.

Offsets and frames count rows of a series, not calendar weeks.  All
expressions of one stage share one ``Window.partitionBy(keys).orderBy(time)``,
so Spark evaluates them after a single shuffle and sort.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestcast.functions.text import safe_div


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def win(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def lags(x: str, keys, order, offsets: Iterable[int], name: str | None = None) -> dict[str, Column]:
    """``{name}_lag_{n}`` for each offset."""
    w = win(keys, order)
    name = name or x
    return {f"{name}_lag_{n}": F.lag(x, n).over(w) for n in offsets}


def jump(x, keys, order) -> Column:
    """Current minus previous row."""
    return _col(x) - F.lag(_col(x), 1).over(win(keys, order))


def pct_change(x, keys, order, n: int) -> Column:
    """x / (x n rows back) - 1; null when the earlier row is missing or zero."""
    return safe_div(_col(x), F.lag(_col(x), n).over(win(keys, order))) - 1


def rolling_mean(x, keys, order, rows: int) -> Column:
    """Mean of the non-null values over up to ``rows`` rows ending here."""
    return F.avg(_col(x)).over(win(keys, order).rowsBetween(-(rows - 1), 0))


def rolling_std(x, keys, order, rows: int, min_count: int) -> Column:
    """Sample std over ``rows`` rows ending here, null below ``min_count`` values."""
    w = win(keys, order).rowsBetween(-(rows - 1), 0)
    return F.when(F.count(_col(x)).over(w) >= min_count, F.stddev_samp(_col(x)).over(w))


def rolling_min(x, keys, order, rows: int) -> Column:
    return F.min(_col(x)).over(win(keys, order).rowsBetween(-(rows - 1), 0))


def rolling_max(x, keys, order, rows: int) -> Column:
    return F.max(_col(x)).over(win(keys, order).rowsBetween(-(rows - 1), 0))


def rows_since_flag(flag, keys, order, none_value: int = 999) -> Column:
    """Rows since the latest row with flag = 1 (0 on such a row); ``none_value``
    before the first."""
    w = win(keys, order)
    rn = F.row_number().over(w)
    last = F.max(F.when(_col(flag) == 1, rn)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return F.coalesce(rn - last, F.lit(none_value)).cast("int")


def with_stages(df: DataFrame, *stages: dict[str, Column]) -> DataFrame:
    """Apply column stages in order; each may read the previous ones."""
    for stage in stages:
        df = df.withColumns(stage)
    return df
