"""Page parsing and the crawler's paging rules on small pages built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from harvestcast.operators.html import parse_page
from harvestcast.plans import pages
from harvestcast.sources.tables import SCHEMAS

BASE = "https://prices.board.example"


def table_html(headers, rows, tbody=True, links=(), div_links=()):
    head = "".join(f"<th> {h} </th>" for h in headers)
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    body = f"<tbody>{body}</tbody>" if tbody else body
    ul = ("<ul class='pagination'>" + "".join(f"<li><a href='{h}'>x</a></li>" for h in links)
          + "</ul>") if links else ""
    div = ("<div class='xPaginationBox'>" + "".join(f"<a href='{h}'>y</a>" for h in div_links)
           + "</div>") if div_links else ""
    return (f"<html><body><div class='summary'>Showing {len(rows)} entries</div>{div}"
            f"<table><thead><tr>{head}</tr></thead>{body}</table>{ul}"
            "<table><tr><td>legend</td></tr></table></body></html>")


def records(parsed):
    return parsed["records"]


def test_extra_cells_get_positional_names():
    got = records(parse_page(table_html(["A", "B"], [["1", "2", "3"]])))
    assert got == [{"A": "1", "B": "2", "Column_3": "3"}]


def test_no_tbody_or_empty_rows_give_nothing():
    assert parse_page(table_html(["A"], [["1"]], tbody=False))["records"] == []
    assert parse_page(table_html(["A", "B"], [["", " "]]))["records"] == []


def test_cell_text_pieces_and_entities():
    html = table_html(["Market", "Price"], [["<b>Kakwao &amp; Sons</b> <span>new</span>", " 4,185.00 "]])
    assert records(parse_page(html)) == [{"Market": "Kakwao & Sonsnew", "Price": "4,185.00"}]


def test_repeated_header_keeps_last_cell():
    assert records(parse_page(table_html(["A", "A"], [["1", "2"]]))) == [{"A": "2"}]


def test_th_cells_count_and_profile():
    html = table_html(["A", "B"], [["x", "y"]]).replace("<td>x</td>", "<th>x</th>")
    parsed = parse_page(html)
    assert records(parsed) == [{"A": "x", "B": "y"}]
    assert parsed["first_table_rows"] == 2
    assert parsed["summary_texts"] == ["Showing 1 entries"]


def test_only_lists_and_boxes_count_as_pagination():
    body = "".join(f"<{tag} class='Pagination'>x</{tag}>" for tag in ("ul", "div", "nav", "li", "span"))
    assert parse_page(f"<html><body>{body}</body></html>")["pagination_count"] == 2


def test_markup_after_white_space_is_no_csv(spark):
    bodies = ["<html>", "\n<html>", "\ufeff\r\n <a,b>", "a,b\n<1>,2"]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in rows.select(F.col("body").rlike(pages.MARKUP)).collect()] == [True, True, True, False]


def test_links_prefer_the_pagination_list():
    html = table_html(["A"], [["1"]], links=["/m?per_page=3000&amp;page=2", "/m?page=1"],
                      div_links=["/m?page=9"])
    parsed = parse_page(html)
    assert parsed["links"] == ["/m?per_page=3000&page=2", "/m?page=1"]
    assert parsed["pagination_count"] == 2
    only_div = parse_page(table_html(["A"], [["1"]], div_links=["/m?page=9"]))
    assert only_div["links"] == ["/m?page=9"]


def write_crawl(spark, folder, crawl_pages):
    """crawl_pages: list of (page_no, rows or None for a failed fetch)."""
    rows = []
    n_pages = max(p for p, _ in crawl_pages)
    links = [f"/site/market?product=2&per_page=2&page={i}" for i in range(1, n_pages + 1)]
    for seq, (page_no, recs) in enumerate(crawl_pages):
        ok = recs is not None
        body = table_html(["Market", "Wholesale"], recs or [], links=links) if ok else None
        rows.append((1000 + seq, 7, 2, page_no, seq, f"{BASE}/site/market?page={page_no}",
                     200 if ok else 500, "text/html; charset=UTF-8", body,
                     dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)))
    df = spark.createDataFrame(rows, SCHEMAS["crawl_pages"])
    df.write.mode("overwrite").parquet(f"{folder}/crawl_pages.parquet")


def kept(df):
    return [(r["page_no"], r["n_records"]) for r in df.orderBy("page_no").collect()]


A, B, C, D, E, F_ = (["m", str(i)] for i in range(1, 7))


def test_boundary_dedup_compares_with_last_accepted(spark, tmp_out):
    write_crawl(spark, tmp_out, [(1, [A, B]), (2, [B, C]), (3, [C, D])])
    assert kept(pages.page_boundary_dedup(spark, tmp_out)) == [(1, 2), (3, 2)]


def test_boundary_dedup_keeps_a_repeated_page(spark, tmp_out):
    write_crawl(spark, tmp_out, [(1, [A, B]), (2, [A, B])])
    assert kept(pages.page_boundary_dedup(spark, tmp_out)) == [(1, 2), (2, 2)]


def test_stop_on_repeat(spark, tmp_out):
    write_crawl(spark, tmp_out, [(1, [A, B]), (2, [C, D]), (3, [C, D]), (4, [E, F_])])
    assert kept(pages.page_stop_on_repeat(spark, tmp_out)) == [(1, 2), (2, 2)]


def test_stop_on_failed_or_oversized_page(spark, tmp_out):
    write_crawl(spark, tmp_out, [(1, [A, B]), (2, None), (3, [C, D])])
    assert kept(pages.page_stop_on_repeat(spark, tmp_out)) == [(1, 2)]
    write_crawl(spark, tmp_out, [(1, [A]), (2, [B, C])])
    assert kept(pages.page_stop_on_repeat(spark, tmp_out)) == [(1, 1)]


def test_frontier_and_links(spark, tmp_out):
    write_crawl(spark, tmp_out, [(1, [A]), (2, [B]), (3, [C])])
    front = pages.page_frontier(spark, tmp_out).orderBy("link_pos").collect()
    assert [(r["page_number"], r["url"]) for r in front] == [
        (2, f"{BASE}/site/market?product=2&per_page=2&page=2"),
        (3, f"{BASE}/site/market?product=2&per_page=2&page=3")]


def write_fetches(spark, folder, fetches):
    """fetches: (crawl_id, page_no, status, content_type, body), in the order fetched."""
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(100 + seq, crawl, 2, page_no, seq, BASE, status, kind, body, at)
            for seq, (crawl, page_no, status, kind, body) in enumerate(fetches)]
    spark.createDataFrame(rows, SCHEMAS["crawl_pages"]).write.mode("overwrite").parquet(f"{folder}/crawl_pages.parquet")


def test_csv_pick_counts_rows_not_lines(spark, tmp_out):
    error_page = "<html>\n<body>\n<h1>Down for repair</h1>\n</body></html>"
    write_fetches(spark, tmp_out, [
        (1, 0, 200, "text/html", error_page),
        (1, 0, 200, "application/octet-stream", 'a,b\n"two\nlines, ""quoted""",1\nx,2\n'),
        (2, 0, 200, "text/CSV", "a,b\n"), (2, 0, 200, "text/csv", "a,b\n1,2\n"),
        (3, 0, 200, "text/plain", "a,b\n1,2,3\n"), (3, 0, 404, "text/csv", "a\n1\n"),
        (4, 0, 200, "text/csv", None), (5, 1, 200, "text/csv", "a\n1\n")])
    got = {tuple(r) for r in pages.payload_csv_pick(spark, tmp_out).collect()}
    assert got == {(1, 101, 2), (2, 102, 0), (4, 106, 0)}


def test_cells_links_and_profile_of_stored_pages(spark, tmp_out):
    huge = "/m?page=99999999999999999999"
    html = table_html(["A", "B"], [["1", ""], ["", ""], ["2", "3"]], links=["/m?page=2", huge, "/m?page=1", "/m?per_page=5"])
    write_fetches(spark, tmp_out, [(1, 1, 200, "text/html", html), (1, 2, 500, "text/html", html), (1, 3, 200, "text/html", None)])
    cells = sorted(tuple(r) for r in pages.page_table_cells(spark, tmp_out).collect())
    assert cells == [(100, 1, "A", "1"), (100, 1, "B", ""), (100, 2, "A", "2"), (100, 2, "B", "3")]
    links = sorted(tuple(r) for r in pages.page_links(spark, tmp_out).collect())
    assert links == [(100, 1, 1, "/m?page=1"), (100, 2, 2, "/m?page=2")]
    assert [tuple(r) for r in pages.page_profile(spark, tmp_out).collect()] == [(100, [], 1, ["Showing 3 entries"], 4)]


def test_marked_section_does_not_end_a_page():
    html = table_html(["A"], [["1"], ["2"]]).replace("<td>2", "<![unknown[ x ]]><td>2")
    assert records(parse_page(html)) == [{"A": "1"}, {"A": "2"}]


def board_page(rows, links=()):
    return table_html(["Commodity", "Market", "Wholesale", "County", "Date"], rows, links=links)


def write_board(spark, folder):
    """Made-up prices: page 1, its failed first fetch, a page starting with page 1's last record, and one more."""
    a, b = ["Beans", " Big  Market", "1,050.5", " alpha ", "2024-03-05"], ["Beans", "Small Market", "-", "Alpha", "2024-03-05"]
    c, d = ["Beans", "Nowhere", "7", "Alpha", "2024-03-06"], ["Beans", "Big Market", "9", "Gone", "2024-03-06", "extra"]
    links = ["/m?page=2", "/m?page=3", "/m?page=3"]
    write_fetches(spark, folder, [
        (1, 1, 500, "text/html", None), (1, 1, 200, "text/html", board_page([a, b], links)),
        (1, 2, 200, "text/html", board_page([b, c])), (1, 3, 200, "text/html", board_page([a, c, d]))])
    spark.createDataFrame([("Alpha", 0.0, 0.0)], SCHEMAS["county_points"]).write.parquet(f"{folder}/county_points.parquet")
    spark.createDataFrame([(5, "Big Market", "Alpha", 0.0, 0.0, dt.date(2020, 1, 1))],
                          SCHEMAS["market_sites"]).write.parquet(f"{folder}/market_sites.parquet")


def test_records_of_kept_pages(spark, tmp_out):
    write_board(spark, tmp_out)
    got = pages.crawl_page_ingest(spark, tmp_out).orderBy("fetch_id", "row_no").collect()
    assert [(r["page_no"], r["row_no"], r["market"], r["wholesale"]) for r in got] == [
        (1, 1, "Big  Market", "1,050.5"), (1, 2, "Small Market", "-"),
        (3, 1, "Big  Market", "1,050.5"), (3, 2, "Nowhere", "7"), (3, 3, "Big Market", "9")]
    assert {r["grade"] for r in got} == {None}
    clean = sorted(tuple(r) for r in pages.scraped_record_clean(spark, tmp_out).collect())
    assert clean == [(2, "Beans", None, "Big Market", "Alpha", dt.date(2024, 3, 5), 1050.5, None),
                     (2, "Beans", None, "Nowhere", "Alpha", dt.date(2024, 3, 6), 7.0, None)]


def test_scraped_job_can_run_twice(spark, tmp_out):
    write_board(spark, tmp_out)
    for _ in range(2):
        assert pages.run_scraped_record_clean(spark, tmp_out, f"{tmp_out}/out") == {"quarantined": 3}
        rows = spark.read.parquet(f"{tmp_out}/out/observations").collect()
        assert [(r["market_id"], r["price_kg"], r["week"]) for r in rows] == [(5, 1050.5, dt.date(2024, 3, 4))]
    reasons = {r["reason"] for r in spark.read.parquet(f"{tmp_out}/out/scraped_quarantine").collect()}
    assert reasons == {"no_price", "unknown_county", "unknown_market"}


def test_pages_are_not_parsed_in_batches_of_thousands(spark):
    """Arrow batches hold up to 10,000 rows, whatever the size of a page."""
    seen = spark.range(1).select(pages.page_parts_udf(F.lit(table_html(["A"], [["1"]]))).alias("p"))
    assert [{"A": "1"}] == seen.first()["p"]["records"]
    plan = seen._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
