"""Declared schemas of the stored tables and their readers.

Every read states its schema, so a changed file fails at the boundary instead
of silently shifting types through the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, L, D, DT, TS, B = (StringType(), IntegerType(), LongType(), DoubleType(), DateType(),
                         TimestampType(), BooleanType())

SCHEMAS: dict[str, StructType] = {
    # survey-board quotes as scraped: prices are text, names as typed
    "price_quotes": _schema(("product_id", I), ("commodity", S), ("classification", S),
                            ("market", S), ("county", S), ("obs_date", DT),
                            ("wholesale", S), ("retail", S), ("unit", S),
                            ("supply_volume", D), ("fetched_at", TS)),
    # trade-network submissions; a replay repeats the whole row
    "trade_quotes": _schema(("submission_id", L), ("trader_id", L), ("county", S),
                            ("obs_date", DT), ("wholesale", D),
                            ("commodity_classification", S), ("year_week", S),
                            ("week_of_year", I), ("bag_price", L), ("bag_size_kg", I),
                            ("received_at", TS)),
    # one row per (grain, market_id, year_week)
    "weekly_grain_stats": _schema(("grain", S), ("county", S), ("market_id", L),
                                  ("year_week", TS), ("price_mean", D), ("price_median", D),
                                  ("price_std", D), ("retail_mean", D), ("retail_median", D),
                                  ("retail_std", D), ("sv_mean", D), ("sv_median", D),
                                  ("sv_std", D)),
    "market_sites": _schema(("market_id", L), ("market", S), ("county", S),
                            ("latitude", D), ("longitude", D), ("opened_on", DT)),
    "crawl_pages": _schema(("fetch_id", L), ("crawl_id", L), ("product_id", I),
                           ("page_no", I), ("fetch_seq", I), ("url", S), ("status", I),
                           ("content_type", S), ("body", S), ("fetched_at", TS)),
    "county_points": _schema(("county", S), ("latitude", D), ("longitude", D)),
    "products": _schema(("product_id", I), ("commodity", S), ("classification", S),
                        ("unit", S)),
    "export_template": _schema(("ID", S), ("Target_RMSE", D), ("Target_MAE", D)),
}

# Output schemas shared by several jobs.
CLEAN_SURVEY_SCHEMA = _schema(("commodity", S), ("classification", S), ("county", S),
                              ("market_id", L), ("obs_date", DT), ("week", DT),
                              ("price_kg", D), ("retail_kg", D), ("supply_volume", D),
                              ("fetched_at", TS))


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def stream_files(spark: SparkSession, path: str, name: str, files_per_trigger: int = 100) -> DataFrame:
    """Read a stored table as a stream, oldest files first.

    ``path`` is a folder that Parquet files keep arriving in, or a single file.
    """
    parent, _, last = path.rstrip("/").rpartition("/")
    # a pattern, because the stream source takes a plain path for a folder
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_trigger)
            .option("maxFileAge", "36500d").option("basePath", parent).parquet(f"{parent}/{{{last}}}"))


# CSV timestamps written with all six fraction digits, so a copy keeps microseconds.
CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv_table(spark: SparkSession, path: str, name: str, strict: bool = False) -> DataFrame:
    """Read a CSV copy of one stored table (header row, ISO dates and
    timestamps) with that table's declared schema.  Text that does not parse
    as its column's type becomes null; with ``strict`` it fails the read."""
    return (spark.read.schema(SCHEMAS[name]).option("header", True)
            .option("mode", "FAILFAST" if strict else "PERMISSIVE").csv(path))


def read_tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def utc_date(ts):
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
