"""Nearest markets and neighbours by great-circle distance, without an all-pairs table.

Markets are placed on a grid of cubes over their 3-D unit vectors.  A point's
candidates are the markets in its own and the 26 neighbouring cubes, which
contain every market within a chord of one cube side.  A market is settled
once its k-th nearest candidate lies inside that guaranteed radius (with room
for the 3-decimal rounding that ranks ties); unsettled markets retry with
larger cubes.  The answer is exact: once a cube side reaches the sphere's
diameter every market is a candidate.

The first cubes are so small that even the fullest holds few markets.  By the
time cubes hold a whole town, its own markets are settled, and only the few
that stand alone still look into it; so a crowded town costs about as much per
market as open country.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestcast.functions.geo import EARTH_RADIUS_KM, haversine_km
from harvestcast.operators.joins import checked_broadcast
from harvestcast.plans.ingest import CLEAN_SURVEY_SQL, survey_quote_ingest
from harvestcast.plans.panel import unfilled_grid
from harvestcast.session import staged
from harvestcast.sources.tables import read_table

OFFSETS = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]


def _with_vectors(points: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return points.withColumns({"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon),
                               "_z": F.sin(lat)})


def _cells(df: DataFrame, size: float, prefix: str) -> DataFrame:
    return df.withColumns({f"{prefix}{a}": F.floor(F.col(f"_{a}") / size).cast("long")
                           for a in "xyz"})


def start_size(pts: DataFrame, k: int) -> float:
    """A cube side that would hold about 2(k+1) markets if they were spread
    evenly over their bounding patch of the sphere."""
    r = pts.agg(F.count(F.lit(1)).alias("n"),
                *[(F.max(f"_{a}") - F.min(f"_{a}")).alias(a) for a in "xyz"]).first()
    if not r["n"]:
        return 2.0
    e = sorted([r["x"] or 0.0, r["y"] or 0.0, r["z"] or 0.0], reverse=True)
    area = max(e[0] * e[1], 1e-12)
    return min(max(math.sqrt(area * 2 * (k + 1) / r["n"]), 1e-6), 2.0)


def candidates(probe: DataFrame, points: DataFrame, size: float) -> DataFrame:
    """Other markets in the cube of each probe market and the 26 around it, with their distance."""
    offsets = F.explode(F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
                                  for a, b, c in OFFSETS]))
    near = _cells(probe, size, "p").withColumn("o", offsets).select(
        "market_id", "latitude", "longitude",
        *[(F.col(f"p{a}") + F.col(f"o.d{a}")).alias(f"c{a}") for a in "xyz"])
    other = _cells(points, size, "c").select(
        F.col("market_id").alias("other_id"), F.col("market").alias("other_name"),
        F.col("latitude").alias("olat"), F.col("longitude").alias("olon"), "cx", "cy", "cz")
    return near.join(other, ["cx", "cy", "cz"]).filter(F.col("other_id") != F.col("market_id")).select(
        "market_id", "other_id", "other_name", haversine_km("latitude", "longitude", "olat", "olon").alias("km"))


def uncrowded_size(pts: DataFrame, size: float, most: int) -> float:
    """``size``, or the first quarter of it, quarter of that and so on whose fullest cube holds at most ``most`` markets.

    Cubes of a few metres are not split further.
    """
    while size > 1e-6:
        fullest = _cells(pts, size, "c").groupBy("cx", "cy", "cz").count().agg(F.max("count")).first()[0]
        if (fullest or 0) <= most:
            break
        size /= 4
    return size


def nearest_k(points: DataFrame, k: int = 3, size: float | None = None) -> DataFrame:
    """points: (market_id, market, latitude, longitude) -> the k nearest others
    of each, as (market_id, rank, other_id, km).

    Where markets share a point, only the first k + 1 by name can be among
    anyone's k nearest, so the others are no candidates.
    """
    pts = staged(_with_vectors(points), "market-points")
    here = Window.partitionBy("latitude", "longitude").orderBy("market", "market_id")
    others = staged(pts.withColumn("_at", F.row_number().over(here)).filter(F.col("_at") <= k + 1).drop("_at"),
                    "market-candidates")
    size = size or uncrowded_size(others, start_size(others, k), 8 * (k + 1))
    pending, found = pts, None
    while True:
        final = size >= 2.0
        radius_km = 2 * EARTH_RADIUS_KM * math.asin(min(size / 2.0, 1.0))
        w = Window.partitionBy("market_id").orderBy(F.round("km", 3), "other_name", "other_id")
        ranked = candidates(pending, others, size).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
        if not final:
            every = Window.partitionBy("market_id")
            ranked = ranked.withColumns({"_n": F.count(F.lit(1)).over(every), "_kth": F.max(F.round("km", 3)).over(every)}
                                        ).filter((F.col("_n") >= k) & (F.col("_kth") + 0.0005 <= radius_km))
        settled = staged(ranked.select("market_id", "rank", "other_id", "km"), "settled-markets")
        found = settled if found is None else found.unionByName(settled)
        if final:
            return found
        pending = staged(pending.join(settled, "market_id", "left_anti"), "pending-markets")
        if pending.isEmpty():
            return found
        size *= 4


def nearest_markets(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    sites = read_table(spark, base, "market_sites").filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    priced = read_table(spark, base, "weekly_grain_stats").select("market_id").distinct()
    cands = sites.join(priced, "market_id", "left_semi").select("market_id", "market", "latitude",
                                                                "longitude")
    near = nearest_k(cands, k)
    aggs = [F.max(F.when(F.col("rank") == i, F.col("other_id"))).alias(f"nearest_{i}")
            for i in range(1, k + 1)]
    aggs += [F.max(F.when(F.col("rank") == i, F.col("km"))).alias(f"km_{i}") for i in range(1, k + 1)]
    wide = near.groupBy("market_id").agg(*aggs)
    return cands.select("market_id").join(wide, "market_id", "left").select(
        "market_id", *[f"nearest_{i}" for i in range(1, k + 1)], *[f"km_{i}" for i in range(1, k + 1)])


def pairs_within(points: DataFrame, radius_km: float) -> DataFrame:
    """Ordered pairs of different markets at most ``radius_km`` apart, as (market_id, other_id, km).

    Cubes are as wide as the chord of the radius, so only neighbouring cubes
    are compared and the work follows the number of pairs in reach.
    """
    chord = 2 * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    pts = _with_vectors(points)
    return candidates(pts, pts, chord * (1 + 1e-6) + 1e-7).filter(F.col("km") <= radius_km).select(
        "market_id", "other_id", "km")


def pairs_within_km(spark: SparkSession, base: str, radius_km: float = 50.0) -> DataFrame:
    """Neighbour lookup: all located markets within reach of each other, both directions."""
    located = ~F.isnan("latitude") & ~F.isnan("longitude")
    sites = read_table(spark, base, "market_sites").filter(located)
    return pairs_within(sites, radius_km).select(
        F.col("market_id").alias("src_market_id"), F.col("other_id").alias("dst_market_id"), "km")


def fill_from_neighbours(grid: DataFrame, counties: DataFrame, group: list[str]) -> DataFrame:
    """Missing prices of a county-week grid from the nearest county that reports that week.

    The reports of one series and week, at most one per county, travel with
    its rows through a single shuffle.  Distances tie within a metre; the
    county name that sorts first then wins.
    """
    week = Window.partitionBy(*group, "week")
    report = F.when(F.col("price_mean").isNotNull(), F.struct("county", "latitude", "longitude", "price_mean"))
    placed = grid.join(checked_broadcast(counties.select("county", "latitude", "longitude")), "county")

    def km(r):
        return haversine_km("latitude", "longitude", r["latitude"], r["longitude"])

    nearest = F.array_min(F.transform("reports", lambda r: F.struct(
        F.round(km(r), 3).alias("rank"), r["county"].alias("county"), km(r).alias("km"), r["price_mean"].alias("price"))))
    own = F.struct(F.lit(0.0).alias("rank"), "county", F.lit(0.0).alias("km"), F.col("price_mean").alias("price"))
    source = F.when(F.col("price_mean").isNotNull(), own).otherwise(nearest)
    return placed.withColumn("reports", F.collect_list(report).over(week)).withColumn("source", source).select(
        *group, "county", "week", "source.price", F.col("source.county").alias("source_county"), "source.km")


def neighbour_fill(spark: SparkSession, base: str) -> DataFrame:
    """The weekly grid of every commodity, gaps priced as in the nearest reporting county."""
    group = ["commodity", "classification"]
    clean = survey_quote_ingest(spark, base).filter(F.col("classification").isNotNull())
    return fill_from_neighbours(unfilled_grid(clean, group), read_table(spark, base, "county_points"), group)


NEAREST_MARKETS_SQL = r"""
WITH c AS (SELECT market_id, market, latitude, longitude FROM market_sites
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL
             AND market_id IN (SELECT market_id FROM weekly_grain_stats)),
p AS (SELECT a.market_id, b.market_id AS other_id, b.market AS other_name,
        2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
          + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
      FROM c a JOIN c b ON a.market_id <> b.market_id),
r AS (SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY round(km, 3), other_name, other_id) AS rk FROM p)
SELECT c.market_id,
  max(CASE WHEN rk = 1 THEN other_id END) AS nearest_1, max(CASE WHEN rk = 2 THEN other_id END) AS nearest_2,
  max(CASE WHEN rk = 3 THEN other_id END) AS nearest_3, max(CASE WHEN rk = 1 THEN km END) AS km_1,
  max(CASE WHEN rk = 2 THEN km END) AS km_2, max(CASE WHEN rk = 3 THEN km END) AS km_3
FROM c LEFT JOIN r ON r.market_id = c.market_id GROUP BY c.market_id
"""

_KM_SQL = """2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
  + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""

PAIRS_WITHIN_KM_SQL = f"""
SELECT a.market_id AS src_market_id, b.market_id AS dst_market_id, {_KM_SQL} AS km
FROM market_sites a JOIN market_sites b ON a.market_id <> b.market_id
WHERE {_KM_SQL} <= 50 AND NOT isnan(a.latitude + a.longitude + b.latitude + b.longitude)
"""

NEIGHBOUR_FILL_SQL = f"""
WITH clean AS ({CLEAN_SURVEY_SQL}),
v AS (SELECT commodity, classification, county, week, avg(price_kg) AS price FROM clean
      WHERE classification IS NOT NULL GROUP BY ALL),
cells AS (SELECT * FROM (SELECT DISTINCT commodity, classification, county FROM v)
          JOIN (SELECT DISTINCT commodity, classification, week FROM v) USING (commodity, classification)),
d AS (SELECT a.county, b.county AS source_county, CASE WHEN a.county = b.county THEN 0 ELSE {_KM_SQL} END AS km
      FROM county_points a CROSS JOIN county_points b)
SELECT c.commodity, c.classification, c.county, c.week, v.price, source_county, km
FROM cells c JOIN d USING (county)
JOIN v ON v.commodity = c.commodity AND v.classification = c.classification AND v.week = c.week AND v.county = source_county
QUALIFY row_number() OVER (PARTITION BY c.commodity, c.classification, c.county, c.week
                           ORDER BY c.county <> source_county, round(km, 3), source_county) = 1
"""
