"""Jobs over the weekly grain statistics table.

One row per (grain, market_id, year_week) with nine weekly measures.  Series
are (grain, market_id) ordered by year_week; the national signal of a grain
is the plain mean over its markets in a week.  Series windows shuffle once on
the series key; week-level tables (at most one row per grain and week) are
joined back with a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestcast.functions.calendar import calendar_columns, iso_week
from harvestcast.functions.text import safe_div
from harvestcast.operators import windows as W
from harvestcast.operators.features import DERIVED_NAMES, EPS6, derived, momentum
from harvestcast.operators.fill import (fill_cascade, fill_centered, fill_forward_backward,
                                        fill_trailing, group_median)
from harvestcast.operators.grid import grid_calendar as calendar_grid
from harvestcast.operators.joins import checked_broadcast
from harvestcast.operators.power import fit_power
from harvestcast.sources.tables import read_table, utc_date

DEFAULT_GRAIN = "Dry Maize__White Maize"
MEASURES = ["price_mean", "price_median", "price_std", "retail_mean", "retail_median",
            "retail_std", "sv_mean", "sv_median", "sv_std"]
SERIES = ["market_id"]


def grain_rows(spark: SparkSession, base: str, grain: str = DEFAULT_GRAIN) -> DataFrame:
    """Rows of one grain; the filter reaches the parquet scan."""
    return read_table(spark, base, "weekly_grain_stats").filter(F.col("grain") == grain)


def national_means(rows: DataFrame) -> DataFrame:
    """Per grain and week: market count and the plain mean of each measure."""
    return rows.groupBy("grain", "year_week").agg(
        F.count(F.lit(1)).alias("n_markets"), *[F.avg(m).alias(m) for m in MEASURES])


def global_weekly_mean(spark: SparkSession, base: str) -> DataFrame:
    return national_means(read_table(spark, base, "weekly_grain_stats"))


def national_lags(rows: DataFrame, measures: list[str], prefix: str = "global_") -> DataFrame:
    """Lags 1-3 of the national means, over the weeks the grain has."""
    nat = national_means(rows)
    w = Window.partitionBy("grain").orderBy("year_week")
    cols = {f"{prefix}{m}_lag_{k}": F.lag(m, k).over(w) for m in measures for k in (1, 2, 3)}
    return nat.select("grain", "year_week", *[c.alias(n) for n, c in cols.items()])


def local_lags(spark: SparkSession, base: str, grain: str = DEFAULT_GRAIN) -> DataFrame:
    rows = grain_rows(spark, base, grain)
    cols = {**W.lags("price_mean", SERIES, "year_week", (1, 2, 3, 7, 14), "price"),
            **W.lags("price_std", SERIES, "year_week", (1, 2, 3), "std"),
            **W.lags("retail_mean", SERIES, "year_week", (1, 2, 3), "retail")}
    return rows.select("market_id", "year_week", "price_mean", *[c.alias(n) for n, c in cols.items()])


def global_lags(spark: SparkSession, base: str, grain: str = DEFAULT_GRAIN) -> DataFrame:
    rows = grain_rows(spark, base, grain)
    nat = national_lags(rows, ["price_mean", "price_std"])
    names = {f"global_price_mean_lag_{k}": f"global_mean_lag_{k}" for k in (1, 2, 3)}
    names.update({f"global_price_std_lag_{k}": f"global_std_lag_{k}" for k in (1, 2, 3)})
    return (rows.select("grain", "market_id", "year_week")
            .join(checked_broadcast(nat), ["grain", "year_week"], "left")
            .select("market_id", "year_week", *[F.col(a).alias(b) for a, b in names.items()]))


def cross_commodity_lags(spark: SparkSession, base: str, grain: str = DEFAULT_GRAIN) -> DataFrame:
    """Each other grain's national mean price, lagged 1-3 over its own weeks,
    beside every row of the target grain."""
    all_rows = read_table(spark, base, "weekly_grain_stats")
    others = all_rows.filter(F.col("grain") != grain)
    w = Window.partitionBy("grain").orderBy("year_week")
    nat = (others.groupBy("grain", "year_week").agg(F.avg("price_mean").alias("m"))
           .select(F.col("grain").alias("other_grain"), "year_week",
                   *[F.lag("m", k).over(w).alias(f"lag_{k}") for k in (1, 2, 3)]))
    # the grain list is a small closed vocabulary, so it travels as a literal array
    names = [r[0] for r in others.select("grain").distinct().orderBy("grain").collect()]
    target = all_rows.filter(F.col("grain") == grain).select("market_id", "year_week")
    if not names:
        return target.select("market_id", "year_week", F.lit(None).cast("string").alias("other_grain"),
                             *[F.lit(None).cast("double").alias(f"lag_{k}") for k in (1, 2, 3)]
                             ).limit(0)
    pairs = target.withColumn("other_grain", F.explode(F.array(*[F.lit(n) for n in names])))
    return (pairs.join(checked_broadcast(nat), ["other_grain", "year_week"], "left")
            .select("market_id", "year_week", "other_grain", "lag_1", "lag_2", "lag_3"))


def _with_local_and_global(rows: DataFrame, measures: list[str]) -> DataFrame:
    local = {}
    for m in measures:
        local.update(W.lags(m, SERIES, "year_week", (1, 2, 3)))
    nat = national_lags(rows, measures)
    return rows.withColumns(local).join(checked_broadcast(nat), ["grain", "year_week"], "left")


def _derived_from_lags(df: DataFrame) -> DataFrame:
    lo = W.rolling_min("price_mean_lag_1", SERIES, "year_week", 3)
    hi = W.rolling_max("price_mean_lag_1", SERIES, "year_week", 3)
    df = df.withColumns({"_lo": lo, "_hi": hi})
    return df.withColumns(derived(
        "price_mean_lag_1", "price_mean_lag_2", "price_mean_lag_3", "price_std_lag_1",
        "price_std_lag_3", "retail_mean_lag_1", "retail_mean_lag_3",
        "global_price_mean_lag_1", "global_price_std_lag_1", "_lo", "_hi"))


def derived_features(spark: SparkSession, base: str, grain: str = DEFAULT_GRAIN) -> DataFrame:
    rows = grain_rows(spark, base, grain)
    df = _with_local_and_global(rows, ["price_mean", "price_std", "retail_mean"])
    return _derived_from_lags(df).select("market_id", "year_week", *DERIVED_NAMES)


def with_momentum(df: DataFrame) -> DataFrame:
    """Percentage changes, second lags, interactions and national comparisons.

    ``df`` has the columns of ``derived_features`` and the lags they come
    from.  Everything is taken from earlier rows of the market.
    """
    previous = W.win(SERIES, "year_week")
    df = df.withColumn("_jump", W.jump("price_mean", SERIES, "year_week"))
    surge = F.when(F.abs("_jump") > 2 * W.rolling_std("_jump", SERIES, "year_week", 12, 4), 1).otherwise(0)
    df = df.withColumn("_surge", surge).withColumns({
        "_last_surge": F.lag("_surge", 1).over(previous), "_m5": F.lag("price_mean", 5).over(previous)})
    return df.withColumns({
        **momentum("price_mean_lag_1", "price_mean_lag_2", "price_mean_lag_3", "_m5", "price_std_lag_1",
                   "global_price_mean_lag_1", "global_price_std_lag_1", "_last_surge"),
        **{f"{c}_lag_1": F.lag(c, 1).over(previous) for c in ("ma_diff", "acceleration", "local_vs_global")},
        "local_vs_global_retail": safe_div(F.col("retail_mean_lag_1"), F.col("global_retail_mean_lag_1") + EPS6)})


MOMENTUM_NAMES = ["pct_1", "pct_2", "pct_4", "ma_diff_lag_1", "acceleration_lag_1", "local_vs_global_lag_1",
                  "velocity_times_volatility", "trend_strength", "surge_momentum", "mean_ratio", "cv_global",
                  "ma_global_local_cross", "local_vs_global_retail"]


def momentum_features(spark: SparkSession, base: str, grain: str = DEFAULT_GRAIN) -> DataFrame:
    df = _with_local_and_global(grain_rows(spark, base, grain), ["price_mean", "price_std", "retail_mean"])
    return with_momentum(_derived_from_lags(df)).select("market_id", "year_week", *MOMENTUM_NAMES)


def level_feature_table(rows: DataFrame) -> DataFrame:
    """Features of the price-level model; complete rows only."""
    df = _derived_from_lags(_with_local_and_global(rows, MEASURES))
    cal = calendar_columns(utc_date(F.col("year_week")))
    df = df.withColumns({k: cal[k] for k in ("sin_week", "cos_week", "sin_month", "cos_month")})
    df = df.withColumns({"label": F.col("price_mean"),
                         "price_velocity_2": F.col("price_mean_lag_2") - F.col("price_mean_lag_3")})
    fixed = ["price_mean_lag_1", "global_price_mean_lag_1", "sin_week", "cos_week",
             "price_velocity_2"]
    lag_cols = [f"{m}_lag_{k}" for m in MEASURES for k in (1, 2, 3)]
    glob_cols = [f"global_{m}_lag_{k}" for m in MEASURES for k in (1, 2, 3)]
    extra = ["velocity_1", "acceleration", "local_vs_global", "trend_3w", "cv_local",
             "price_retail_ratio", "retail_trend", "sin_month", "cos_month"]
    rest = [c for c in [*lag_cols, *glob_cols, *extra] if c not in fixed]
    features = [*fixed, *rest]
    return (df.select("market_id", "year_week", "label", *features)
            .na.drop(subset=["label", *features]))


LEVEL_FEATURES_FIXED = ["price_mean_lag_1", "global_price_mean_lag_1", "sin_week", "cos_week",
                        "price_velocity_2"]


def level_features(spark: SparkSession, base: str, grain: str = DEFAULT_GRAIN) -> DataFrame:
    return level_feature_table(grain_rows(spark, base, grain))


def seasonal_profile(spark: SparkSession, base: str, grain: str = DEFAULT_GRAIN) -> DataFrame:
    rows = grain_rows(spark, base, grain).filter(F.col("price_mean").isNotNull())
    return (rows.groupBy("market_id", iso_week(utc_date(F.col("year_week"))).alias("iso_week"))
            .agg(F.count(F.lit(1)).alias("n"), F.median("price_mean").alias("median_price")))


def bounds(df: DataFrame, keys: list[str], x: str) -> DataFrame:
    """n, mean, sample std, min, max and the clip interval [min-std, max+std]."""
    out = df.filter(F.col(x).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), F.max(x).alias("max"))
    return out.withColumns({"lo": F.col("min") - F.col("std"), "hi": F.col("max") + F.col("std")})


def history_bounds(spark: SparkSession, base: str, grain: str = DEFAULT_GRAIN) -> DataFrame:
    return bounds(grain_rows(spark, base, grain), ["market_id"], "price_mean")


def grid_calendar(spark: SparkSession, base: str) -> DataFrame:
    rows = read_table(spark, base, "weekly_grain_stats").select(
        "grain", "market_id", utc_date(F.col("year_week")).alias("week"), "price_mean",
        "price_std")
    return calendar_grid(rows, ["grain", "market_id"], "week").select(
        "grain", "market_id", "week", "observed", "price_mean", "price_std")


def calendar_series(spark: SparkSession, base: str, grain: str = DEFAULT_GRAIN) -> DataFrame:
    """The calendar grid of one grain: one row per market and Monday."""
    return grid_calendar(spark, base).filter(F.col("grain") == grain)


def fill_trailing_query(spark: SparkSession, base: str, grain: str = DEFAULT_GRAIN) -> DataFrame:
    return calendar_series(spark, base, grain).select(
        "market_id", "week", fill_trailing("price_mean", SERIES, "week").alias("filled"))


def fill_centered_query(spark: SparkSession, base: str, grain: str = DEFAULT_GRAIN) -> DataFrame:
    return calendar_series(spark, base, grain).select(
        "market_id", "week", fill_centered("price_mean", SERIES, "week").alias("filled"))


def fill_seasonal_query(spark: SparkSession, base: str, grain: str = DEFAULT_GRAIN) -> DataFrame:
    seasonal = group_median("price_mean", ["market_id", iso_week("week")])
    return calendar_series(spark, base, grain).select(
        "market_id", "week", F.coalesce("price_mean", seasonal).alias("filled"))


def fill_key_median_query(spark: SparkSession, base: str, grain: str = DEFAULT_GRAIN) -> DataFrame:
    out = fill_cascade(calendar_series(spark, base, grain), "price_mean", SERIES, "week",
                       iso_week("week"), "filled", source="fill_source")
    return out.select("market_id", "week", "filled", "fill_source")


def fill_forward_backward_query(spark: SparkSession, base: str,
                                grain: str = DEFAULT_GRAIN) -> DataFrame:
    return calendar_series(spark, base, grain).select(
        "market_id", "week", fill_forward_backward("price_mean", SERIES, "week").alias("filled"))


def holdout_weeks(rows: DataFrame, k: int = 2) -> DataFrame:
    """Per distinct week: split and the recency weight of a training week.

    The week table has one row per week, so its unpartitioned windows stay
    small whatever the data volume.
    """
    weeks = rows.select("year_week").distinct()
    desc = Window.orderBy(F.col("year_week").desc())
    weeks = weeks.withColumn("_r", F.row_number().over(desc))
    weeks = weeks.withColumn("split", F.when(F.col("_r") <= k, "test").otherwise("train"))
    asc = Window.partitionBy("split").orderBy("year_week")
    n_train = F.count(F.lit(1)).over(Window.partitionBy("split"))
    ordinal = F.row_number().over(asc) - 1
    weight = F.when(F.col("split") == "train",
                    F.when(n_train > 1, ordinal / (n_train - 1)).otherwise(F.lit(1.0)))
    return weeks.select("year_week", "split", weight.cast("double").alias("weight"))


def time_holdout(spark: SparkSession, base: str, grain: str = DEFAULT_GRAIN, k: int = 2) -> DataFrame:
    rows = grain_rows(spark, base, grain)
    return (rows.select("market_id", "year_week")
            .join(checked_broadcast(holdout_weeks(rows, k)), "year_week")
            .select("market_id", "year_week", "split", "weight"))


def price_changes(rows: DataFrame) -> DataFrame:
    """price_mean minus the previous row of its market; non-null only."""
    return (rows.select("market_id", "year_week",
                        W.jump("price_mean", SERIES, "year_week").alias("y"))
            .filter(F.col("y").isNotNull()))


def power_transform(spark: SparkSession, base: str, grain: str = DEFAULT_GRAIN) -> DataFrame:
    rows = grain_rows(spark, base, grain)
    weeks = holdout_weeks(rows)
    train = (price_changes(rows).join(checked_broadcast(weeks), "year_week")
             .filter(F.col("split") == "train").select("market_id", "year_week", "y"))
    train = train.cache()
    fit = fit_power(train, "y")
    out = train.withColumn("z", fit.transform("y")).withColumn("lambda", F.lit(fit.lam))
    return out.withColumn("y_back", fit.inverse("z")).select(
        "market_id", "year_week", "y", "z", "lambda", "y_back")


def price_histogram(spark: SparkSession, base: str, grain: str = DEFAULT_GRAIN,
                    bins: int = 50) -> DataFrame:
    """Equal-width bins of price change ('raw') and of its transform
    ('transformed', fitted on training weeks), all bins listed."""
    rows = grain_rows(spark, base, grain)
    changes = price_changes(rows).cache()
    weeks = holdout_weeks(rows)
    train = changes.join(checked_broadcast(weeks), "year_week").filter(F.col("split") == "train")
    fit = fit_power(train.select("y"), "y")
    values = changes.select(F.lit("raw").alias("series"), F.col("y").alias("v")).unionByName(
        changes.select(F.lit("transformed").alias("series"), fit.transform("y").alias("v")))
    return equal_width_histogram(values, "series", "v", bins)


def equal_width_histogram(values: DataFrame, group: str, v: str, bins: int) -> DataFrame:
    """Counts per bin 1..bins over [min, max] of each group; max goes in the last
    bin, and when min = max everything is in bin 1."""
    ext = values.groupBy(group).agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    ext = checked_broadcast(ext.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins))
    b = F.when(F.col("_w") > 0, F.least(F.floor((F.col(v) - F.col("_lo")) / F.col("_w")) + 1,
                                        F.lit(bins))).otherwise(1).cast("int")
    counts = values.join(ext, group).groupBy(group, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    frame = ext.select(group, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (frame.join(counts, [group, "bin"], "left")
            .select(group, "bin", (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lo"),
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("hi"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def measure_correlation(spark: SparkSession, base: str, grain: str = DEFAULT_GRAIN) -> DataFrame:
    """Pearson r of every ordered pair of the nine measures on pairwise
    complete rows.

    Each row is expanded into its 81 (x, y) value pairs inside the scan
    stage; partial aggregation folds them to 81 groups per task before any
    shuffle, so the expansion never crosses the network.
    """
    rows = grain_rows(spark, base, grain)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(x).alias("vx"),
                 F.col(y).alias("vy"))
        for x in MEASURES for y in MEASURES])).alias("p")
    long = rows.select(pairs).select("p.*").filter(F.col("vx").isNotNull() & F.col("vy").isNotNull())
    r = F.try_divide(F.covar_samp("vx", "vy"), F.stddev_samp("vx") * F.stddev_samp("vy"))
    found = long.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"), r.alias("r"))
    names = F.explode(F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"))
                                for x in MEASURES for y in MEASURES])).alias("k")
    every = rows.sparkSession.range(1).select(names).select("k.*")
    return (every.join(found, ["x", "y"], "left")
            .select("x", "y", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "r"))


def future_frame(spark: SparkSession, base: str, n: int = 1) -> DataFrame:
    rows = read_table(spark, base, "weekly_grain_stats").select(
        "grain", "market_id", utc_date(F.col("year_week")).alias("week")).distinct()
    hist = rows.withColumn("is_future", F.lit(False))
    last = rows.groupBy("grain", "market_id").agg(F.max("week").alias("_last"))
    fut = last.select("grain", "market_id", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_k"),
                      "_last").select(
        "grain", "market_id", F.date_add("_last", F.col("_k") * 7).alias("week"),
        F.lit(True).alias("is_future"))
    return hist.unionByName(fut)


def market_coverage_check(spark: SparkSession, base: str) -> DataFrame:
    sites = read_table(spark, base, "market_sites").select(
        "market_id", (F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .alias("_located"), F.lit(True).alias("_site"))
    counts = read_table(spark, base, "weekly_grain_stats").groupBy("market_id").agg(
        F.count(F.lit(1)).alias("n_rows"))
    both = sites.join(counts, "market_id", "full")
    status = (F.when(F.col("_site").isNull(), "unknown")
              .when(F.col("n_rows").isNull(), "no_prices")
              .when(F.col("_located"), "priced").otherwise("unlocated"))
    return both.select("market_id", status.alias("status"),
                       F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


_G = "'Dry Maize__White Maize'"

GLOBAL_WEEKLY_MEAN_SQL = """
SELECT grain, year_week, count(*) AS n_markets, avg(price_mean) AS price_mean,
  avg(price_median) AS price_median, avg(price_std) AS price_std, avg(retail_mean) AS retail_mean,
  avg(retail_median) AS retail_median, avg(retail_std) AS retail_std, avg(sv_mean) AS sv_mean,
  avg(sv_median) AS sv_median, avg(sv_std) AS sv_std
FROM weekly_grain_stats GROUP BY grain, year_week
"""

LOCAL_LAGS_SQL = f"""
SELECT market_id, year_week, price_mean,
  lag(price_mean, 1) OVER w AS price_lag_1, lag(price_mean, 2) OVER w AS price_lag_2,
  lag(price_mean, 3) OVER w AS price_lag_3, lag(price_mean, 7) OVER w AS price_lag_7,
  lag(price_mean, 14) OVER w AS price_lag_14,
  lag(price_std, 1) OVER w AS std_lag_1, lag(price_std, 2) OVER w AS std_lag_2,
  lag(price_std, 3) OVER w AS std_lag_3,
  lag(retail_mean, 1) OVER w AS retail_lag_1, lag(retail_mean, 2) OVER w AS retail_lag_2,
  lag(retail_mean, 3) OVER w AS retail_lag_3
FROM weekly_grain_stats WHERE grain = {_G}
WINDOW w AS (PARTITION BY market_id ORDER BY year_week)
"""

GLOBAL_LAGS_SQL = f"""
WITH g AS (SELECT year_week, avg(price_mean) AS m, avg(price_std) AS s
           FROM weekly_grain_stats WHERE grain = {_G} GROUP BY year_week),
l AS (SELECT year_week, lag(m, 1) OVER w AS m1, lag(m, 2) OVER w AS m2, lag(m, 3) OVER w AS m3,
        lag(s, 1) OVER w AS s1, lag(s, 2) OVER w AS s2, lag(s, 3) OVER w AS s3
      FROM g WINDOW w AS (ORDER BY year_week))
SELECT r.market_id, r.year_week, m1 AS global_mean_lag_1, m2 AS global_mean_lag_2,
  m3 AS global_mean_lag_3, s1 AS global_std_lag_1, s2 AS global_std_lag_2, s3 AS global_std_lag_3
FROM weekly_grain_stats r JOIN l USING (year_week) WHERE r.grain = {_G}
"""

CROSS_COMMODITY_LAGS_SQL = f"""
WITH g AS (SELECT grain, year_week, avg(price_mean) AS m FROM weekly_grain_stats
           WHERE grain <> {_G} GROUP BY grain, year_week),
l AS (SELECT grain, year_week, lag(m, 1) OVER w AS lag_1, lag(m, 2) OVER w AS lag_2,
        lag(m, 3) OVER w AS lag_3 FROM g WINDOW w AS (PARTITION BY grain ORDER BY year_week)),
o AS (SELECT DISTINCT grain FROM g)
SELECT t.market_id, t.year_week, o.grain AS other_grain, l.lag_1, l.lag_2, l.lag_3
FROM (SELECT market_id, year_week FROM weekly_grain_stats WHERE grain = {_G}) t
CROSS JOIN o LEFT JOIN l ON l.grain = o.grain AND l.year_week = t.year_week
"""

SEASONAL_PROFILE_SQL = f"""
SELECT market_id, CAST(weekofyear(CAST(year_week AS DATE)) AS INTEGER) AS iso_week,
  count(*) AS n, median(price_mean) AS median_price
FROM weekly_grain_stats WHERE grain = {_G} AND price_mean IS NOT NULL GROUP BY ALL
"""

HISTORY_BOUNDS_SQL = f"""
SELECT market_id, count(*) AS n, avg(price_mean) AS mean, stddev_samp(price_mean) AS std,
  min(price_mean) AS min, max(price_mean) AS max,
  min(price_mean) - stddev_samp(price_mean) AS lo, max(price_mean) + stddev_samp(price_mean) AS hi
FROM weekly_grain_stats WHERE grain = {_G} AND price_mean IS NOT NULL GROUP BY market_id
"""

GRID_CALENDAR_SQL = """
WITH r AS (SELECT grain, market_id, CAST(year_week AS DATE) AS week, price_mean, price_std
           FROM weekly_grain_stats),
s AS (SELECT grain, market_id, min(week) AS lo, max(week) AS hi FROM r GROUP BY ALL),
c AS (SELECT grain, market_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week
      FROM s)
SELECT c.grain, c.market_id, c.week, r.week IS NOT NULL AS observed, r.price_mean, r.price_std
FROM c LEFT JOIN r USING (grain, market_id, week)
"""

_SERIES_SQL = f"""
WITH g AS ({GRID_CALENDAR_SQL}), s AS (SELECT * FROM g WHERE grain = {_G})
"""

FILL_TRAILING_SQL = _SERIES_SQL + """
SELECT market_id, week, coalesce(price_mean, avg(price_mean) OVER (PARTITION BY market_id
  ORDER BY week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)) AS filled FROM s
"""

FILL_CENTERED_SQL = _SERIES_SQL + """
SELECT market_id, week, coalesce(price_mean,
  avg(price_mean) OVER (PARTITION BY market_id ORDER BY week ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING),
  (avg(price_mean) OVER (PARTITION BY market_id ORDER BY week ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
   + avg(price_mean) OVER (PARTITION BY market_id ORDER BY week ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)) / 2
  ) AS filled FROM s
"""

FILL_SEASONAL_SQL = _SERIES_SQL + """
SELECT market_id, week, coalesce(price_mean,
  median(price_mean) OVER (PARTITION BY market_id, weekofyear(week))) AS filled FROM s
"""

FILL_KEY_MEDIAN_SQL = _SERIES_SQL + """,
t AS (SELECT *, coalesce(price_mean, avg(price_mean) OVER (PARTITION BY market_id ORDER BY week
        ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)) AS x_t FROM s),
u AS (SELECT *, coalesce(x_t, median(price_mean) OVER (PARTITION BY market_id, weekofyear(week)))
        AS x_s FROM t),
v AS (SELECT *, coalesce(x_s, median(x_s) OVER (PARTITION BY market_id)) AS filled FROM u)
SELECT market_id, week, filled,
  CASE WHEN price_mean IS NOT NULL THEN 'observed' WHEN x_t IS NOT NULL THEN 'trailing'
       WHEN x_s IS NOT NULL THEN 'seasonal' WHEN filled IS NOT NULL THEN 'median' END AS fill_source
FROM v
"""

FILL_FORWARD_BACKWARD_SQL = _SERIES_SQL + """
SELECT market_id, week, coalesce(
  last_value(price_mean IGNORE NULLS) OVER (PARTITION BY market_id ORDER BY week
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  first_value(price_mean IGNORE NULLS) OVER (PARTITION BY market_id ORDER BY week
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS filled FROM s
"""

TIME_HOLDOUT_SQL = f"""
WITH r AS (SELECT * FROM weekly_grain_stats WHERE grain = {_G}),
w AS (SELECT year_week, row_number() OVER (ORDER BY year_week DESC) AS rd FROM (SELECT DISTINCT year_week FROM r)),
t AS (SELECT year_week, CASE WHEN rd <= 2 THEN 'test' ELSE 'train' END AS split FROM w),
o AS (SELECT year_week, split,
        CASE WHEN split = 'train' THEN
          CASE WHEN count(*) OVER (PARTITION BY split) > 1
               THEN (row_number() OVER (PARTITION BY split ORDER BY year_week) - 1)
                    / (count(*) OVER (PARTITION BY split) - 1)
               ELSE 1.0 END END::DOUBLE AS weight FROM t)
SELECT r.market_id, r.year_week, o.split, o.weight FROM r JOIN o USING (year_week)
"""

MEASURE_CORRELATION_SQL = f"""
WITH r AS (SELECT * FROM weekly_grain_stats WHERE grain = {_G}),
u AS (UNPIVOT r ON price_mean, price_median, price_std, retail_mean, retail_median, retail_std,
      sv_mean, sv_median, sv_std INTO NAME m VALUE v),
k AS (SELECT market_id, year_week, m, v FROM u)
SELECT a.m AS x, b.m AS y, count(*) AS n,
  CASE WHEN stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0
       THEN covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)) END AS r
FROM k a JOIN k b USING (market_id, year_week)
GROUP BY a.m, b.m
"""

FUTURE_FRAME_SQL = """
WITH r AS (SELECT DISTINCT grain, market_id, CAST(year_week AS DATE) AS week FROM weekly_grain_stats)
SELECT grain, market_id, week, false AS is_future FROM r
UNION ALL
SELECT grain, market_id, CAST(max(week) + INTERVAL 7 DAY AS DATE), true FROM r GROUP BY ALL
"""

MARKET_COVERAGE_CHECK_SQL = """
WITH s AS (SELECT market_id, latitude IS NOT NULL AND longitude IS NOT NULL AS located FROM market_sites),
c AS (SELECT market_id, count(*) AS n FROM weekly_grain_stats GROUP BY market_id)
SELECT coalesce(s.market_id, c.market_id) AS market_id,
  CASE WHEN s.market_id IS NULL THEN 'unknown' WHEN c.market_id IS NULL THEN 'no_prices'
       WHEN s.located THEN 'priced' ELSE 'unlocated' END AS status,
  coalesce(c.n, 0) AS n_rows
FROM s FULL JOIN c ON s.market_id = c.market_id
"""

DERIVED_FEATURES_SQL = f"""
WITH r AS (SELECT * FROM weekly_grain_stats WHERE grain = {_G}),
g AS (SELECT year_week, avg(price_mean) AS gm, avg(price_std) AS gs FROM r GROUP BY year_week),
gl AS (SELECT year_week, lag(gm) OVER (ORDER BY year_week) AS gm1,
         lag(gs) OVER (ORDER BY year_week) AS gs1 FROM g),
l AS (SELECT market_id, year_week,
        lag(price_mean, 1) OVER w AS m1, lag(price_mean, 2) OVER w AS m2, lag(price_mean, 3) OVER w AS m3,
        lag(price_std, 1) OVER w AS s1, lag(price_std, 3) OVER w AS s3,
        lag(retail_mean, 1) OVER w AS r1, lag(retail_mean, 3) OVER w AS r3
      FROM r WINDOW w AS (PARTITION BY market_id ORDER BY year_week)),
b AS (SELECT l.*, gl.gm1, gl.gs1,
        min(m1) OVER (PARTITION BY market_id ORDER BY year_week ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS lo,
        max(m1) OVER (PARTITION BY market_id ORDER BY year_week ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS hi
      FROM l JOIN gl USING (year_week))
SELECT market_id, year_week, m1 - m2 AS velocity_1, (m1 - m2) - (m2 - m3) AS acceleration,
  m1 / nullif(gm1 + 1e-6, 0) AS local_vs_global, m1 - m3 AS trend_3w,
  m1 - (m1 + m2 + m3) / 3 AS ma_diff, s1 / nullif(m1 + 1e-5, 0) AS cv_local,
  s1 / nullif(gs1 + 1e-5, 0) AS volatility_ratio, m1 / nullif(r1 + 1e-6, 0) AS price_retail_ratio,
  r1 - r3 AS retail_trend, (m1 - m2) / nullif(s1 + 1e-5, 0) AS momentum_strength,
  (m1 - lo) / nullif(hi - lo + 1e-5, 0) AS position_3w, (m1 - m3) / nullif(s3 + 1e-5, 0) AS dist_from_ma3
FROM b
"""

MOMENTUM_FEATURES_SQL = """
WITH g AS (SELECT * FROM weekly_grain_stats WHERE grain = 'Dry Maize__White Maize'),
n AS (SELECT year_week, lag(avg(price_mean)) OVER w AS gm1, lag(avg(price_std)) OVER w AS gs1,
        lag(avg(retail_mean)) OVER w AS gr1
      FROM g GROUP BY year_week WINDOW w AS (ORDER BY year_week)),
l AS (SELECT market_id, year_week, gm1, gs1, gr1, lag(price_mean) OVER w AS m1, lag(price_mean, 2) OVER w AS m2,
        lag(price_mean, 3) OVER w AS m3, lag(price_mean, 5) OVER w AS m5, lag(price_std) OVER w AS s1,
        lag(retail_mean) OVER w AS r1, price_mean - lag(price_mean) OVER w AS jump
      FROM g JOIN n USING (year_week) WINDOW w AS (PARTITION BY market_id ORDER BY year_week)),
j AS (SELECT *, m1 - (m1 + m2 + m3) / 3 AS ma_diff, (m1 - m2) - (m2 - m3) AS acc, m1 / nullif(gm1 + 1e-6, 0) AS lvg,
        CASE WHEN count(jump) OVER w >= 4 AND abs(jump) > 2 * stddev_samp(jump) OVER w THEN 1 ELSE 0 END AS surge
      FROM l WINDOW w AS (PARTITION BY market_id ORDER BY year_week ROWS 11 PRECEDING))
SELECT market_id, year_week, m1 / nullif(m2, 0) - 1 AS pct_1, m1 / nullif(m3, 0) - 1 AS pct_2,
  m1 / nullif(m5, 0) - 1 AS pct_4, lag(ma_diff) OVER w AS ma_diff_lag_1, lag(acc) OVER w AS acceleration_lag_1,
  lag(lvg) OVER w AS local_vs_global_lag_1, (m1 - m2) * s1 AS velocity_times_volatility,
  (m1 - m3) * acc AS trend_strength, (m1 - m2) * lag(surge) OVER w AS surge_momentum,
  m1 / nullif(gm1 + 1e-5, 0) AS mean_ratio, gs1 / nullif(gm1 + 1e-5, 0) AS cv_global, gm1 - m1 AS ma_global_local_cross,
  r1 / nullif(gr1 + 1e-6, 0) AS local_vs_global_retail
FROM j WINDOW w AS (PARTITION BY market_id ORDER BY year_week)
"""
