"""Stored-page ingestion: the survey board's crawl, replayed as Spark jobs.

Fetched responses sit in ``crawl_pages``.  Pages are parsed where they are
stored (one pass), then the crawler's paging rules run as
per-crawl aggregates over small per-page summaries: a page contributes its
record count and the hashes of its records, never its body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.functions.calendar import week_start
from harvestcast.functions.text import match_key, parse_number, positive_or_null, squeeze_ws, strip_ws
from harvestcast.operators.html import page_parts_udf
from harvestcast.operators.joins import checked_broadcast
from harvestcast.plans.ingest import market_lookup
from harvestcast.session import scratch_path
from harvestcast.sources.tables import CSV_TIMESTAMP, read_table
from harvestcast.streaming.upsert import append_new

BOARD_BASE = "https://prices.board.example"
PAGE_PARAM = r"[?&]page=(\d+)"


PAGE_IDS = ["fetch_id", "crawl_id", "product_id", "page_no", "fetch_seq"]
# A quoted CSV field, which may hold commas, line breaks and doubled quotes.
# White space and a byte-order mark may come before the first tag.
MARKUP = r"^[\s\uFEFF]*<"
QUOTED_FIELD = r'(?<![^,\r\n])("[^"]*")+'
BOARD_COLUMNS = {"Commodity": "commodity", "Classification": "classification", "Grade": "grade",
                 "Sex": "sex", "Market": "market", "Wholesale": "wholesale", "Retail": "retail",
                 "Supply Volume": "supply_volume", "County": "county", "Date": "date"}


def is_html() -> Column:
    """Whether a fetch is a successful HTML response with a body."""
    return F.coalesce((F.col("status") == 200) & F.col("body").isNotNull()
                      & F.lower("content_type").startswith("text/html"), F.lit(False))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Every fetch with its parts; one that is no usable page has no records and no links."""
    parts = pages.select(*PAGE_IDS, is_html().alias("usable"),
                         page_parts_udf(F.when(is_html(), F.col("body"))).alias("parts"))
    return parts.select(*PAGE_IDS, "usable", "parts.*")


def html_parts(spark: SparkSession, base: str) -> DataFrame:
    return parsed_pages(read_table(spark, base, "crawl_pages").filter(is_html()))


def page_table_cells(spark: SparkSession, base: str) -> DataFrame:
    rows = html_parts(spark, base).select("fetch_id", F.posexplode("records").alias("_pos", "record"))
    return rows.select("fetch_id", (F.col("_pos") + 1).alias("row_no"),
                       F.explode("record").alias("header", "text"))


def numbered_links(links: str) -> Column:
    """The links that name a page, by page number and then place on the page."""
    numbered = F.transform(links, lambda href, i: F.struct(
        F.regexp_extract(href, PAGE_PARAM, 1).try_cast("int").alias("page_number"),
        i.alias("place"), href.alias("href")))
    return F.array_sort(F.filter(numbered, lambda link: link["page_number"].isNotNull()))


def page_links(spark: SparkSession, base: str) -> DataFrame:
    links = html_parts(spark, base).select("fetch_id", F.posexplode(numbered_links("links")).alias("_pos", "link"))
    return links.select("fetch_id", (F.col("_pos") + 1).alias("link_pos"), "link.page_number", "link.href")


def page_frontier(spark: SparkSession, base: str, board: str = BOARD_BASE) -> DataFrame:
    """Addresses linked from the first usable fetch of each crawl's page 1."""
    pages = read_table(spark, base, "crawl_pages").filter((F.col("page_no") == 1) & is_html())
    first = parsed_pages(pages).groupBy("crawl_id").agg(
        F.min_by("links", F.struct("fetch_seq", "fetch_id")).alias("links"))
    links = first.select("crawl_id", F.posexplode(numbered_links("links")).alias("_pos", "link"))
    url = F.when(F.col("link.href").startswith("http"), F.col("link.href")).otherwise(
        F.concat(F.lit(board), F.col("link.href")))
    return links.filter(F.col("link.page_number") != 1).select(
        "crawl_id", (F.col("_pos") + 1).alias("link_pos"), "link.page_number", url.alias("url"))


def page_profile(spark: SparkSession, base: str) -> DataFrame:
    return html_parts(spark, base).select("fetch_id", "export_links", "pagination_count",
                                          "summary_texts", "first_table_rows")


def payload_csv_pick(spark: SparkSession, base: str) -> DataFrame:
    """First export-endpoint response per crawl that is a usable CSV.

    Quoted fields are emptied before lines and commas are counted.  A body
    parses as CSV when it is no markup and no row is longer than the header.
    """
    pages = read_table(spark, base, "crawl_pages").filter((F.col("page_no") == 0) & (F.col("status") == 200))
    plain = F.regexp_replace(F.coalesce("body", F.lit("")), QUOTED_FIELD, "_")
    lines = F.filter(F.split(plain, r"\r\n|\r|\n"), lambda line: F.trim(line) != "")
    sized = pages.select("crawl_id", "fetch_seq", "fetch_id", "content_type", F.col("body").rlike(MARKUP).alias("markup"),
                         F.transform(lines, lambda line: F.size(F.split(line, ","))).alias("widths"))
    n_rows = F.greatest(F.size("widths") - 1, F.lit(0))
    parses = ~F.col("markup") & (n_rows >= 1) & (F.array_max("widths") == F.get("widths", F.lit(0)))
    return (sized.filter(F.lower("content_type").contains("csv") | parses).groupBy("crawl_id")
            .agg(F.min_by(F.struct("fetch_id", n_rows.alias("n_rows")), F.struct("fetch_seq", "fetch_id")).alias("p"))
            .select("crawl_id", "p.fetch_id", "p.n_rows"))


def sorted_record(record: Column) -> Column:
    """A record as (header, text) pairs that compare equal whatever their order on the page."""
    return F.array_sort(F.map_entries(record))


def kept_pages(parsed: DataFrame) -> DataFrame:
    """Pages of each crawl but those whose first record equals the last accepted one.

    Page 1 counts at its first usable fetch, the pages that it links to at
    their first fetch.  Only a page's first and last record are compared.
    """
    order = F.struct("fetch_seq", "fetch_id")
    page = F.struct("page_no", "fetch_id", F.size("records").alias("n"),
                    sorted_record(F.get("records", F.lit(0))).alias("head"),
                    sorted_record(F.try_element_at("records", F.lit(-1))).alias("tail"))
    usable_first = F.when((F.col("page_no") != 1) | F.col("usable"), order)
    fetched = parsed.groupBy("crawl_id", "page_no").agg(
        F.min_by(page, usable_first).alias("page"),
        F.min_by("links", F.when((F.col("page_no") == 1) & F.col("usable"), order)).alias("links"))
    crawls = fetched.groupBy("crawl_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("page.n") > 0, F.col("page")))).alias("pages"),
        F.first("links", ignorenulls=True).alias("links"))
    linked = F.transform(numbered_links("links"), lambda link: link["page_number"])
    visited = crawls.withColumn("linked", linked).select("crawl_id", F.filter(
        "pages", lambda p: (p["page_no"] == 1) | F.array_contains("linked", p["page_no"])).alias("pages"))
    kept = F.expr("""aggregate(pages, slice(pages, 1, 0), (kept, p) ->
        CASE WHEN size(kept) > 0 AND p.head = element_at(kept, -1).tail THEN kept ELSE concat(kept, array(p)) END)""")
    return visited.select("crawl_id", F.explode(kept).alias("page")).select(
        "crawl_id", "page.page_no", "page.fetch_id", F.col("page.n").alias("n_records"))


def page_boundary_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Drop a page whose first record equals the last accepted record."""
    parsed = parsed_pages(read_table(spark, base, "crawl_pages"))
    return kept_pages(parsed).select("crawl_id", "page_no", "n_records")


def page_stop_on_repeat(spark: SparkSession, base: str, max_pages: int = 20) -> DataFrame:
    """Keep pages 1, 2, ... until one is missing, failed, empty, or restarts
    records already kept (or is larger than all kept so far)."""
    parsed = parsed_pages(read_table(spark, base, "crawl_pages").filter(F.col("page_no").between(1, max_pages)))
    hashes = F.transform("records", lambda r: F.xxhash64(sorted_record(r)))
    pages = parsed.groupBy("crawl_id", "page_no").agg(F.min_by(
        F.struct("page_no", F.col("usable").alias("ok"), F.size("records").alias("n"), hashes.alias("hs")),
        F.struct("fetch_seq", "fetch_id")).alias("p"))
    per_crawl = pages.groupBy("crawl_id").agg(F.array_sort(F.collect_list("p")).alias("ps"))
    init = ("named_struct('stop', false, 'next', 1, 'kept', cast(array() as array<bigint>), "
            "'out', cast(array() as array<struct<page_no:int,n:int>>))")
    stop = ("p.page_no <> acc.next OR NOT p.ok OR p.n = 0 OR "
            "(size(acc.kept) > 0 AND (p.n > size(acc.kept) OR "
            "element_at(p.hs, 1) = element_at(acc.kept, size(acc.kept) - p.n + 1)))")
    step = (f"CASE WHEN acc.stop THEN acc WHEN {stop} THEN named_struct('stop', true, "
            "'next', acc.next, 'kept', acc.kept, 'out', acc.out) "
            "ELSE named_struct('stop', false, 'next', acc.next + 1, 'kept', concat(acc.kept, p.hs), "
            "'out', concat(acc.out, array(named_struct('page_no', p.page_no, 'n', p.n)))) END")
    kept = per_crawl.select("crawl_id", F.explode(
        F.expr(f"aggregate(ps, {init}, (acc, p) -> {step}).out")).alias("k"))
    return kept.select("crawl_id", "k.page_no", F.col("k.n").alias("n_records"))


def crawl_page_ingest(spark: SparkSession, base: str) -> DataFrame:
    """One row per record of the kept pages, with the board's ten columns as text.

    The parsed pages are written to the shared folder once: the paging rule
    reads their outline and the records come from the same copy.
    """
    path = scratch_path(spark, "parsed-pages")
    parsed_pages(read_table(spark, base, "crawl_pages")).write.parquet(path)
    parsed = spark.read.parquet(path)
    kept = kept_pages(parsed).select("fetch_id")
    rows = parsed.join(kept, "fetch_id", "left_semi").select(
        "product_id", "crawl_id", "fetch_id", "page_no", F.posexplode("records").alias("_pos", "record"))
    return rows.select("product_id", "crawl_id", "fetch_id", "page_no", (F.col("_pos") + 1).alias("row_no"),
                       *[F.col("record")[header].alias(name) for header, name in BOARD_COLUMNS.items()])


def run_crawl_page_ingest(spark: SparkSession, base: str, out_dir: str) -> None:
    """Write the record table and one CSV folder per product."""
    crawl_page_ingest(spark, base).write.mode("overwrite").parquet(f"{out_dir}/crawl_records")
    write_by_product(spark.read.parquet(f"{out_dir}/crawl_records"), f"{out_dir}/crawl_records_by_product")


def tag_scraped_records(records: DataFrame, county_points: DataFrame) -> DataFrame:
    """Typed columns of scraped records and a quarantine ``reason`` (null if good)."""
    cp = checked_broadcast(county_points.select(match_key("county").alias("_k"),
                                                F.col("county").alias("_county")))
    out = records.join(cp, match_key("county") == F.col("_k"), "left").select(
        "product_id", strip_ws("commodity").alias("commodity"),
        strip_ws("classification").alias("classification"), squeeze_ws("market").alias("market"),
        F.col("_county").alias("county"),
        F.try_to_timestamp(strip_ws("date"), F.lit("yyyy-MM-dd")).cast("date").alias("obs_date"),
        positive_or_null(parse_number("wholesale")).alias("price_kg"),
        positive_or_null(parse_number("retail")).alias("retail_kg"), F.col("wholesale").alias("_raw_price"))
    reason = (F.when(F.col("price_kg").isNull(), "no_price")
              .when(F.col("obs_date").isNull(), "bad_date")
              .when(F.col("county").isNull(), "unknown_county"))
    return out.withColumn("reason", reason)


def clean_scraped_records(tagged: DataFrame) -> DataFrame:
    """Good records; equal ones (product, market, county, day and price text) count once."""
    keys = ["product_id", "market", "county", "obs_date", "_raw_price"]
    one = tagged.filter(F.col("reason").isNull()).groupBy(*keys).agg(
        F.min(F.struct("commodity", "classification", "price_kg", "retail_kg")).alias("v"))
    return one.select("product_id", "v.commodity", "v.classification", "market", "county",
                      "obs_date", "v.price_kg", "v.retail_kg")


def scraped_record_clean(spark: SparkSession, base: str) -> DataFrame:
    """Typed observations from the records of the kept pages."""
    return clean_scraped_records(tag_scraped_records(
        crawl_page_ingest(spark, base), read_table(spark, base, "county_points")))


def write_by_product(records: DataFrame, out_dir: str) -> None:
    """One CSV folder per product id (``product_id=<id>/``, header row); a
    product without records gets no folder.  The rebalance hint lets adaptive
    execution split a product holding most rows over several writer tasks
    instead of funnelling it through one."""
    (records.hint("rebalance", "product_id").write.mode("overwrite").option("header", True)
     .option("timestampFormat", CSV_TIMESTAMP).partitionBy("product_id").csv(out_dir))


def run_scraped_record_clean(spark: SparkSession, base: str, out_dir: str) -> dict:
    """Write quarantined records with a reason and append the clean ones to the
    survey observation table ``observations``, which holds known markets only.

    An observation that the table already has is not added again, so the job
    can be repeated.
    """
    run_crawl_page_ingest(spark, base, out_dir)
    markets = market_lookup(read_table(spark, base, "market_sites"))
    tagged = (tag_scraped_records(spark.read.parquet(f"{out_dir}/crawl_records"),
                                  read_table(spark, base, "county_points"))
              .join(markets, match_key("market") == F.col("_market_key"), "left")
              .withColumn("reason", F.coalesce("reason", F.when(F.col("_market_id").isNull(), "unknown_market"))))
    (tagged.filter(F.col("reason").isNotNull()).drop("_market_key", "_market_id").write.mode("overwrite")
     .parquet(f"{out_dir}/scraped_quarantine"))
    found = (clean_scraped_records(tagged).join(markets, match_key("market") == F.col("_market_key"))
             .select("commodity", "classification", "county", F.col("_market_id").alias("market_id"), "obs_date",
                     "price_kg", "retail_kg", F.lit(None).cast("double").alias("supply_volume"),
                     F.lit(None).cast("timestamp").alias("fetched_at"), week_start("obs_date").alias("week")))
    append_new(spark, found, f"{out_dir}/observations",
               ["commodity", "classification", "county", "market_id", "obs_date", "price_kg", "retail_kg"], "week")
    return {"quarantined": spark.read.parquet(f"{out_dir}/scraped_quarantine").count()}
