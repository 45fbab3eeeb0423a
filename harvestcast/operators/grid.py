"""Dense weekly grids for keyed series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestcast.session import checkpoint_root


def grid_observed_weeks(values: DataFrame, group: Sequence[str], key: str, week: str) -> DataFrame:
    """Every key of a group crossed with every week any key of the group
    reports, left-joined to ``values``.

    ``values`` (one row per series and week, so panel-sized whatever the quote
    volume) is checkpointed to the shared folder first: the key list, the week
    list and the values then read that small table instead of each re-reading
    and re-aggregating the raw quotes.  The key and week lists meet through an
    equi-join on the group columns.  A week nobody reports stays absent.
    """
    group = list(group)
    checkpoint_root(values.sparkSession)
    values = values.checkpoint(eager=True)
    keys = values.select(*group, key).distinct().withColumn("_g", F.lit(0))
    # proven bound: at most (groups in the product catalogue) x (Mondays in the
    # covered date range) rows, whatever the quote volume
    weeks = F.broadcast(values.select(*group, week).distinct().withColumn("_g", F.lit(0)))
    cells = keys.join(weeks, [*group, "_g"]).drop("_g")
    return cells.join(values, [*group, key, week], "left")


def grid_calendar(values: DataFrame, keys: Sequence[str], week: str) -> DataFrame:
    """Every Monday from each series' first to its last week, with its values
    where reported and nulls elsewhere; ``observed`` marks reported weeks.

    Each row brings the missing Mondays up to the series' next row, so
    ``values`` is read once and joined with nothing.
    """
    keys = list(keys)
    following = F.date_sub(F.lead(week).over(Window.partitionBy(*keys).orderBy(week)), 7)
    mondays = F.sequence(week, F.greatest(week, "_until"), F.expr("INTERVAL 7 DAYS"))
    rows = values.withColumn("_until", following).select("*", F.posexplode(mondays).alias("_gap", "_monday"))
    observed = F.col("_gap") == 0
    rest = [F.when(observed, F.col(c)).alias(c) for c in values.columns if c not in (*keys, week)]
    return rows.select(*keys, F.col("_monday").alias(week), *rest, observed.alias("observed"))
