"""Model jobs: encodings, feature tables, fits, held-out accuracy, forecasts.

* price-change model: boosted trees on leakage-free features of the filled
  county panel.  The change is counted from the median of the latest reported
  prices, so that a mistyped price neither starts a forecast nor sets a leaf;
  forecasts advance all counties one horizon per pass.
* price-level model: boosted trees on lagged grain statistics.
* two-source model: pooled elastic net from survey features to trade price,
  then a recursive forecast with predictions fed back as survey lags.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestcast.functions.calendar import calendar_columns
from harvestcast.operators import windows as W
from harvestcast.operators.features import derived, momentum
from harvestcast.operators.joins import checked_broadcast
from harvestcast.operators.models import (assemble, county_one_hot, fit_elastic_net, fit_gbt,
                                          importance_table)
from harvestcast.operators.power import PowerFit, fit_power
from harvestcast.plans.forecast import clip_col, export_rows, template_counties
from harvestcast.plans.grain import bounds, grain_rows, holdout_weeks, level_feature_table
from harvestcast.plans.panel import weekly_panel_build
from harvestcast.plans.reconcile import (TRADE_CLASS, bridge_table, metrics_frame, survey_weekly,
                                         trade_weekly)
from harvestcast.operators.fill import fill_forward_backward
from harvestcast.operators.grid import grid_calendar
from harvestcast.plans.ingest import trade_quote_ingest
from harvestcast.session import checkpoint_root
from harvestcast.sources.tables import read_table

KEYS = ["county"]


def panel_holdout(panel: DataFrame, k: int = 2) -> DataFrame:
    """Split and recency weight per panel week (holdout rule on distinct weeks)."""
    return holdout_weeks(panel.select(F.col("week").alias("year_week")), k).withColumnRenamed(
        "year_week", "week")


def county_encodings(panel: DataFrame, weeks: DataFrame) -> DataFrame:
    """county_mean and county_share from training weeks only."""
    train = panel.join(checked_broadcast(weeks.filter(F.col("split") == "train")), "week")
    stats = train.groupBy("county").agg(F.avg("price_mean").alias("county_mean"),
                                        F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    stats = stats.withColumn("county_share", F.col("_n") / total).drop("_n")
    return panel.select("county").distinct().join(stats, "county", "left")


def target_encoding(spark: SparkSession, base: str) -> DataFrame:
    panel = weekly_panel_build(spark, base)
    return county_encodings(panel, panel_holdout(panel))


DELTA_FEATURES = ["m1", "m2", "m3", "s1", "s2", "s3", "lag_7", "lag_14", "gm1", "gm2", "gm3",
                  "gs1", "gs2", "gs3", "velocity_1", "acceleration", "local_vs_global",
                  "trend_3w", "ma_diff", "cv_local", "volatility_ratio", "momentum_strength",
                  "position_3w", "dist_from_ma3", "surge_lag_1", "weeks_since_surge_lag_1",
                  "jump_std_lag_1", "volatility_spike", "sin_week", "cos_week", "sin_month",
                  "cos_month", "county_mean", "county_share", "pct_1", "pct_2", "pct_4",
                  "ma_diff_lag_1", "acceleration_lag_1", "local_vs_global_lag_1",
                  "velocity_times_volatility", "trend_strength", "surge_momentum", "mean_ratio",
                  "cv_global", "ma_global_local_cross"]
# Newest training weeks that decide how many trees the change model gets.
VALIDATION_WEEKS = 12
MOST_TREES = 40
# Changes beyond these quantiles of the training weeks count as the quantile itself.
LIMITS = (0.01, 0.99)


def recent_level(panel: DataFrame, keys: list[str], weeks: int = 26, latest: int = 3) -> Column:
    """Median of the ``latest`` newest prices reported within ``weeks`` rows before a row.

    Filled gaps don't count: they repeat earlier prices, mistyped ones included.
    """
    price = F.col("price_mean")
    if "fill_source" in panel.columns:
        price = F.when(F.col("fill_source").isin("observed", "forecast"), price)
    seen = F.collect_list(price).over(W.win(keys, "week").rowsBetween(-weeks, -1))
    newest = F.sort_array(F.slice(seen, F.greatest(F.size(seen) - latest + 1, F.lit(1)), latest))
    n = F.size(newest)
    middle = (F.get(newest, F.floor((n - 1) / 2).cast("int")) + F.get(newest, F.floor(n / 2).cast("int"))) / 2
    return F.when(n > 0, middle)


def delta_feature_frame(panel: DataFrame, encodings: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Price-change features where every value comes from earlier rows.

    Surge flags and jump volatility are computed on current rows and then
    lagged one row, so the label (this week's change) never leaks in.  With
    ``group`` columns, ``panel`` holds one panel per group and none sees another.
    """
    keys, by_week = [*group, "county"], [*group, "week"]
    w = W.win(keys, "week")
    nat = panel.groupBy(by_week).agg(F.avg("price_mean").alias("_gm"), F.avg("price_std").alias("_gs"))
    # one row per week: the national series is small enough for one ordered window
    nw = Window.partitionBy(*group).orderBy("week")
    nat = nat.select(*by_week, *[F.lag("_gm", k).over(nw).alias(f"gm{k}") for k in (1, 2, 3)],
                     *[F.lag("_gs", k).over(nw).alias(f"gs{k}") for k in (1, 2, 3)])
    df = panel.withColumns({
        **{f"m{k}": F.lag("price_mean", k).over(w) for k in (1, 2, 3)},
        **{f"s{k}": F.lag("price_std", k).over(w) for k in (1, 2, 3)},
        "_m5": F.lag("price_mean", 5).over(w), "lag_7": F.lag("price_mean", 7).over(w), "lag_14": F.lag("price_mean", 14).over(w),
        "_jump": W.jump("price_mean", keys, "week"), "start": recent_level(panel, keys), "_rn": F.row_number().over(w)})
    df = df.withColumn("_jstd", W.rolling_std("_jump", keys, "week", 12, 4))
    df = df.withColumn("_surge", F.when(F.abs("_jump") > 2 * F.col("_jstd"), 1).otherwise(0))
    df = df.withColumn("_since", W.rows_since_flag("_surge", keys, "week"))
    df = df.withColumns({
        "surge_lag_1": F.lag("_surge", 1).over(w),
        "weeks_since_surge_lag_1": F.lag("_since", 1).over(w),
        "jump_std_lag_1": F.lag("_jstd", 1).over(w),
        "volatility_spike": F.when(F.col("s1") > 1.3 * F.col("s2"), 1).otherwise(0),
        "_lo": W.rolling_min("m1", keys, "week", 3), "_hi": W.rolling_max("m1", keys, "week", 3)})
    df = df.withColumn("start", F.coalesce("start", "m1")).join(checked_broadcast(nat), by_week, "left")
    feats = derived("m1", "m2", "m3", "s1", "s3", F.lit(None).cast("double"),
                    F.lit(None).cast("double"), "gm1", "gs1", "_lo", "_hi")
    feats = {k: v for k, v in feats.items() if k not in ("price_retail_ratio", "retail_trend")}
    cal = calendar_columns("week")
    feats |= momentum("m1", "m2", "m3", "_m5", "s1", "gm1", "gs1", "surge_lag_1")
    df = df.withColumns({**feats, **{k: cal[k] for k in ("sin_week", "cos_week", "sin_month",
                                                          "cos_month")}})
    df = df.withColumns({f"{c}_lag_1": F.lag(c, 1).over(w) for c in ("ma_diff", "acceleration", "local_vs_global")})
    df = df.join(checked_broadcast(encodings), "county", "left")
    return df.withColumn("label", F.col("price_mean") - F.col("m1"))


def delta_feature_table(panel: DataFrame, warmup: int = 14, encodings: DataFrame | None = None) -> DataFrame:
    enc = encodings or county_encodings(panel, panel_holdout(panel))
    df = delta_feature_frame(panel, enc).filter(F.col("_rn") > warmup)
    fixed = ["label", "m1", "m2", "m3", "lag_7", "lag_14", "gm1", "county_mean", "county_share"]
    rest = [c for c in DELTA_FEATURES if c not in fixed]
    return df.select("county", "week", *fixed, *rest, "price_mean", "start")


def delta_features(spark: SparkSession, base: str) -> DataFrame:
    return delta_feature_table(weekly_panel_build(spark, base)).drop("price_mean", "start")


@dataclass(frozen=True)
class ChangeModel:
    """Boosted trees for the transformed weekly change, with the county as a category."""

    counties: StringIndexerModel
    encodings: DataFrame
    power: PowerFit
    trees: GBTRegressionModel

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``predicted``, the price level: the latest prices' median plus the predicted change from it."""
        return self.trees.transform(features).withColumn("predicted", F.col("start") + self.power.inverse("prediction"))


def packed(df: DataFrame, counties: StringIndexerModel) -> DataFrame:
    return assemble(counties.transform(df.withColumn("start_gap", F.col("start") - F.col("m1"))),
                    [*DELTA_FEATURES, "start_gap"], categories=("county_index",))


def fit_change_model(panel: DataFrame, test_weeks: int = 2) -> tuple[ChangeModel, DataFrame]:
    """The model and the feature rows of all weeks with their split.

    The trees start from the median of the latest prices and learn what is
    added to it, held within ``LIMITS`` so that no single jump sets a leaf.
    A first fit leaves out the newest training weeks and tells how many trees
    predict them best; the final one has as many and sees all training weeks.
    """
    checkpoint_root(panel.sparkSession)
    weeks = panel_holdout(panel, test_weeks)
    encodings = county_encodings(panel, weeks).checkpoint()
    feats = delta_feature_table(panel, encodings=encodings)
    counties = StringIndexer(inputCol="county", outputCol="county_index", stringOrderType="alphabetAsc",
                             handleInvalid="keep").fit(encodings.select("county"))
    # packed before the week join (a narrow join), checkpointed for the fit's passes
    vectors = packed(feats.filter(F.col("label").isNotNull()), counties).select(
        "county", "week", "m1", "start", "price_mean", "features")
    rows = vectors.join(checked_broadcast(weeks), "week").checkpoint(eager=True)
    added = F.col("price_mean") - F.col("start")
    train = rows.filter(F.col("split") == "train")
    lo, hi = train.agg(F.percentile(added, F.array(*map(F.lit, LIMITS)))).first()[0]
    train = train.withColumn("label", F.greatest(F.least(added, F.lit(hi)), F.lit(lo)))
    power = fit_power(train.select("label"), "label")
    newest = train.agg(F.max("week")).first()[0]
    train = train.withColumns({"z": power.transform("label"),
                               "newest": F.col("week") > F.date_sub(F.lit(newest), 7 * VALIDATION_WEEKS)})
    settings = dict(weight="weight", step_size=0.03, max_depth=6, min_instances=30, subset="0.8", seed=42,
                    max_bins=max(32, len(counties.labels) + 1))
    trial = fit_gbt(train.filter("not newest"), None, "z", max_iter=MOST_TREES, **settings)
    errors = trial.evaluateEachIteration(train.filter("newest"), "absolute")
    n_trees = errors.index(min(errors)) + 1
    return ChangeModel(counties, encodings, power, fit_gbt(train, None, "z", max_iter=n_trees, **settings)), rows


def gbt_delta_fit(spark: SparkSession, base: str) -> DataFrame:
    """Held-out test rows with actual level and the predicted level."""
    model, rows = fit_change_model(weekly_panel_build(spark, base))
    return model.score(rows.filter(F.col("split") == "test")).select(
        "county", "week", F.col("price_mean").alias("actual"), F.col("predicted").alias("prediction"))


def change_forecast(panel: DataFrame, model: ChangeModel, horizons: int = 2, group: Sequence[str] = (),
                    history: DataFrame | None = None) -> DataFrame:
    """Advance every county one week per pass: features of the appended week,
    predicted change, new level, clipped to the range of ``history`` (default:
    the panel).  With ``group`` columns, each group's panel is forecast from its
    own last week."""
    keys = [*group, "county"]
    bnd = checked_broadcast(bounds(history or panel, keys, "price_mean").select(*keys, "lo", "hi"))
    columns = [*keys, "week", "price_mean", "price_std", "fill_source"]
    ext, out = panel.select(*columns), None
    for h in range(1, horizons + 1):
        last = ext.groupBy(*keys).agg(F.max_by(F.struct("week", "price_std"), "week").alias("_l"))
        future = last.select(*keys, F.date_add("_l.week", 7).alias("week"), F.lit(None).cast("double").alias("price_mean"),
                             F.col("_l.price_std").alias("price_std"), F.lit("future").alias("fill_source"))
        frame = delta_feature_frame(ext.unionByName(future), model.encodings, group).filter("fill_source = 'future'")
        frame = packed(frame, model.counties).select(*keys, "week", "start", "price_std", "features")
        step = (model.score(frame).join(bnd, keys, "left")
                .select(*keys, "week", clip_col("predicted", "lo", "hi").alias("price_mean"), "price_std",
                        F.lit("forecast").alias("fill_source"))).checkpoint()
        ext = ext.unionByName(step)
        piece = step.select(*keys, "week", F.lit(h).alias("horizon"), F.col("price_mean").alias("prediction"))
        out = piece if out is None else out.unionByName(piece)
    return out


def price_change_forecast(spark: SparkSession, base: str) -> DataFrame:
    panel = weekly_panel_build(spark, base).cache()
    return change_forecast(panel, fit_change_model(panel)[0])


def change_model_metrics(model: ChangeModel, rows: DataFrame) -> DataFrame:
    """Held-out errors of the model and, beside them, of the forecast that nothing changes."""
    test = model.score(rows.filter(F.col("split") == "test"))
    return metrics_frame(test, "price_mean", "predicted").withColumn("forecast", F.lit("model")).unionByName(
        metrics_frame(test, "price_mean", "m1").withColumn("forecast", F.lit("no_change")))


def run_price_change_forecast(spark: SparkSession, base: str, out_dir: str) -> dict:
    """Write test metrics and the export (anchor rows, then forecasts)."""
    panel = weekly_panel_build(spark, base).cache()
    model, rows = fit_change_model(panel)
    change_model_metrics(model, rows).write.mode("overwrite").parquet(f"{out_dir}/change_model_metrics")
    fc = change_forecast(panel, model)
    targets = checked_broadcast(template_counties(read_table(spark, base, "export_template")))
    anchor = (trade_quote_ingest(spark, base).filter(F.col("commodity_classification") == TRADE_CLASS)
              .groupBy("county", "week").agg(F.avg("price_kg").alias("prediction"))
              .join(targets, "county"))
    anchor = anchor.withColumn("_r", F.row_number().over(
        Window.partitionBy("county").orderBy(F.col("week").desc()))).filter(F.col("_r") <= 6)
    rows_out = (export_rows(anchor).withColumn("_part", F.lit(0))
                .unionByName(export_rows(fc.join(targets, "county")).withColumn("_part", F.lit(1))))
    ordered = rows_out.withColumn("_c", F.regexp_extract("ID", r"^(.*)_Week_\d+$", 1))
    pos = F.row_number().over(Window.orderBy("_part", "_c", "week")) - 1
    export = ordered.select(pos.alias("position"), "ID", "Target_RMSE", "Target_MAE")
    (export.orderBy("position").drop("position").coalesce(1).write.mode("overwrite")
     .option("header", True).csv(f"{out_dir}/export"))
    metrics = spark.read.parquet(f"{out_dir}/change_model_metrics")
    return {r["forecast"]: r.asDict() for r in metrics.collect()}


def _level_split(spark: SparkSession, base: str, grain: str):
    rows = grain_rows(spark, base, grain)
    table = level_feature_table(rows)
    features = [c for c in table.columns if c not in ("market_id", "year_week", "label")]
    # Features are packed into one vector before the week join: a join that
    # carries ~70 loose columns compiles far slower than one carrying a vector.
    packed = assemble(table, features).select("market_id", "year_week", "label", "features")
    weeks = checked_broadcast(holdout_weeks(rows))
    # The fit passes over its input several times and scoring once more; a
    # checkpoint in the shared folder computes the window-heavy feature plan
    # once and keeps the rows if an executor is lost.
    checkpoint_root(spark)
    return packed.join(weeks, "year_week").checkpoint(eager=True), features


def fit_level_model(spark: SparkSession, base: str, grain: str = "Dry Maize__White Maize"):
    split, features = _level_split(spark, base, grain)
    model = fit_gbt(split.filter(F.col("split") == "train"), None, "label")
    return model, split, features


def price_level_model(spark: SparkSession, base: str,
                      grain: str = "Dry Maize__White Maize") -> DataFrame:
    model, split, features = fit_level_model(spark, base, grain)
    scored = model.transform(split.filter(F.col("split") == "test"))
    return scored.select("market_id", "year_week", F.col("label").alias("actual"), "prediction")


def feature_importance(spark: SparkSession, base: str,
                       grain: str = "Dry Maize__White Maize") -> DataFrame:
    model, _, features = fit_level_model(spark, base, grain)
    return importance_table(spark, model, features)


def run_price_level_model(spark: SparkSession, base: str, out_dir: str,
                          grain: str = "Dry Maize__White Maize") -> dict:
    model, split, features = fit_level_model(spark, base, grain)
    scored = model.transform(split.filter(F.col("split") == "test"))
    metrics = metrics_frame(scored, "label", "prediction")
    metrics.write.mode("overwrite").parquet(f"{out_dir}/level_model_metrics")
    importance_table(spark, model, features).write.mode("overwrite").parquet(
        f"{out_dir}/level_model_importance")
    return metrics.first().asDict()


BRIDGE_INPUTS = ["survey_price", "survey_ma3", "lag1", "lag2", "lag3"]


def scale_stats(train: DataFrame, cols: list[str]) -> dict:
    """Column medians, then mean and population std of the imputed columns."""
    med = train.agg(*[F.median(c).alias(c) for c in cols]).first().asDict()
    imputed = train.select(*[F.coalesce(F.col(c), F.lit(med[c])).alias(c) for c in cols])
    row = imputed.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return {c: (med[c], row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def apply_scale(df: DataFrame, stats: dict) -> DataFrame:
    out = {}
    for c, (med, mean, std) in stats.items():
        x = F.coalesce(F.col(c), F.lit(med))
        out[f"z_{c}"] = (x - F.lit(mean)) / F.lit(std) if std else F.lit(0.0)
    return df.withColumns(out)


def impute_and_scale(spark: SparkSession, base: str) -> DataFrame:
    bridge = bridge_table(survey_weekly(spark, base), trade_weekly(spark, base)).cache()
    stats = scale_stats(bridge, BRIDGE_INPUTS)
    indexer, _, _ = county_one_hot(bridge)
    out = indexer.transform(apply_scale(bridge, stats))
    return out.select("county", "week", F.col("county_index").cast("int"),
                      *[f"z_{c}" for c in BRIDGE_INPUTS])


def _fit_bridge(spark: SparkSession, base: str):
    bridge = bridge_table(survey_weekly(spark, base), trade_weekly(spark, base)).cache()
    stats = scale_stats(bridge, BRIDGE_INPUTS)
    indexer, encoder, levels = county_one_hot(bridge)
    data = encoder.transform(indexer.transform(apply_scale(bridge, stats)))
    z = [f"z_{c}" for c in BRIDGE_INPUTS]
    names = [f"county_{c}" for c in levels] + ["county___unseen"]
    fit = fit_elastic_net(data, z, "trade_price", extra_vector="county_vec", extra_names=names)
    return bridge, stats, levels, fit, data


def elastic_net_fit(spark: SparkSession, base: str) -> DataFrame:
    _, _, _, fit, _ = _fit_bridge(spark, base)
    rows = [(n, c) for n, c in zip(fit.names, fit.coefficients) if n != "county___unseen"]
    rows.append(("intercept", fit.intercept))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def two_source_forecast(spark: SparkSession, base: str, end=None, default_days: int = 28) -> DataFrame:
    """Recursive trade-price forecast per target county with the pooled
    elastic net; each prediction becomes the newest survey value."""
    bridge, stats, levels, fit, _ = _fit_bridge(spark, base)
    coef = dict(zip(fit.names, fit.coefficients))
    # fold the scaling into raw-unit weights of (current, ma3, lag1, lag2, lag3)
    wz = {c: coef[f"z_{c}"] / stats[c][2] if stats[c][2] else 0.0 for c in BRIDGE_INPUTS}
    shift = fit.intercept - sum(coef[f"z_{c}"] * stats[c][1] / stats[c][2]
                                for c in BRIDGE_INPUTS if stats[c][2])
    county_w = spark.createDataFrame([(c, coef[f"county_{c}"]) for c in levels],
                                     "county string, _cw double")
    targets = checked_broadcast(template_counties(read_table(spark, base, "export_template")))
    survey = survey_weekly(spark, base)
    grid = grid_calendar(survey, KEYS, "week")
    filled = grid.withColumn("v", fill_forward_backward("survey_price", KEYS, "week"))
    w = W.win(KEYS, "week")
    state = (filled.select("county", "week", F.struct(
        F.col("week").alias("last_week"), F.col("v").alias("l1"),
        F.coalesce(F.lag("v", 1).over(w), F.col("v")).alias("l2"),
        F.coalesce(F.lag("v", 2).over(w), F.lag("v", 1).over(w), F.col("v")).alias("l3")
    ).alias("_s")).groupBy("county").agg(F.max_by("_s", "week").alias("_s")).select("county", "_s.*"))
    state = state.join(targets, "county").join(checked_broadcast(county_w), "county", "left")
    state = state.withColumn("_cw", F.coalesce("_cw", F.lit(coef.get("county___unseen", 0.0))))
    origin = F.max("last_week").over(Window.partitionBy())
    state = state.withColumn("_origin", origin)
    end_col = F.date_add("_origin", default_days) if end is None else F.lit(end).cast("date")
    state = state.withColumn("_n", F.greatest(F.ceil(F.datediff(end_col, "_origin") / 7).cast("int"),
                                              F.lit(0)))
    score = (f"({shift} + _cw + {wz['survey_price']} * acc.l1 + "
             f"{wz['survey_ma3']} * acc.l1 + {wz['lag1']} * acc.l1 + "
             f"{wz['lag2']} * acc.l2 + {wz['lag3']} * acc.l3)")
    step = (f"named_struct('l1', {score}, 'l2', acc.l1, 'l3', acc.l2, "
            f"'p', concat(acc.p, array({score})))")
    init = "named_struct('l1', l1, 'l2', l2, 'l3', l3, 'p', cast(array() as array<double>))"
    preds = F.expr(f"aggregate(sequence(1, greatest(_n, 1)), {init}, (acc, h) -> "
                   f"CASE WHEN h <= _n THEN {step} ELSE acc END).p")
    return (state.select("county", "_origin", F.posexplode(preds).alias("_i", "prediction"))
            .select("county", F.date_add("_origin", (F.col("_i") + 1) * 7).alias("week"),
                    (F.col("_i") + 1).cast("int").alias("horizon"), "prediction"))


def run_two_source_forecast(spark: SparkSession, base: str, out_dir: str, end=None) -> dict:
    """Report training MAE/RMSE and write the template export as CSV."""
    bridge, stats, levels, fit, data = _fit_bridge(spark, base)
    coef = F.lit(fit.intercept)
    for n, c in zip(fit.names[:len(BRIDGE_INPUTS)], fit.coefficients[:len(BRIDGE_INPUTS)]):
        coef = coef + F.lit(c) * F.col(n)
    cw = spark.createDataFrame([(c, float(fit.coefficients[len(BRIDGE_INPUTS) + i]))
                                for i, c in enumerate(levels)], "county string, _cw double")
    fitted = data.join(F.broadcast(cw), "county", "left").withColumn(
        "_p", coef + F.coalesce("_cw", F.lit(0.0)))
    m = metrics_frame(fitted, "trade_price", "_p").first()
    fc = two_source_forecast(spark, base, end)
    template = read_table(spark, base, "export_template").select(
        "*", F.col("_metadata.row_index").alias("_i"))
    kept = template.withColumn("_t", F.row_number().over(Window.orderBy("_i")) - 1).filter(
        F.col("_t") >= 10).select(F.lit(1).alias("_part"), F.lit(None).cast("string").alias("_c"),
                                  F.lit(None).cast("date").alias("week"), "_t", "ID",
                                  "Target_RMSE", "Target_MAE")
    new = export_rows(fc).select(F.lit(0).alias("_part"),
                                 F.regexp_extract("ID", r"^(.*)_Week_\d+$", 1).alias("_c"),
                                 "week", F.lit(None).cast("int").alias("_t"), "ID",
                                 "Target_RMSE", "Target_MAE")
    out = new.unionByName(kept).orderBy("_part", "_c", "week", "_t")
    (out.select("ID", "Target_RMSE", "Target_MAE").coalesce(1).write.mode("overwrite")
     .option("header", True).csv(f"{out_dir}/two_source_export"))
    return {"mae": m["mae"], "rmse": m["rmse"]}
