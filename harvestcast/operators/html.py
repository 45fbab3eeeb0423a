"""Parse one stored HTML page into the parts the page jobs need.

A small per-page helper built on the standard library's ``html.parser``;
Spark runs it page by page (``page_parts_udf``), so pages are parsed in parallel
where they are stored and never pass through the driver.

Rules (those of the board's crawler):
* only the first ``<table>`` counts; headers are the cells of the first
  ``<tr>`` of its ``<thead>``; data rows are the ``<tr>`` of its ``<tbody>``
  (no tbody, no rows); ``td`` and ``th`` both count as cells;
* a cell's text is its text pieces, each stripped, joined with no separator;
* pagination links are the ``<a href>`` inside the first
  ``<ul class="pagination">``, else inside the first ``<div>`` whose class
  contains "paginat" in any case.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, MapType, StringType, StructField, StructType

SUMMARY_RE = re.compile(r"page|showing|entries", re.I)
PAGINAT_RE = re.compile(r"paginat", re.I)
MARKED_SECTION = re.compile(r"<!\[[^>]*>?")


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.headers: list[str] = []
        self.rows: list[list[str]] = []
        self.table_rows = 0
        self.links: list[str] = []
        self.export_links: list[str] = []
        self.pagination_count = 0
        self.summary: list[str] = []
        # first-table state
        self._table_state = 0          # 0 before, 1 inside, 2 after the first table
        self._table_depth = 0
        self._thead_seen = self._tbody_seen = False
        self._in_thead = self._in_tbody = False
        self._header_tr_done = False
        self._in_header_tr = False
        self._row: list[str] | None = None
        self._cell: list[str] | None = None
        # pagination containers: ("ul" | "div", depth) while open
        self._ul_done = self._div_done = False
        self._ul_open: list[int] | None = None
        self._div_open: list[int] | None = None
        self._ul_links: list[str] = []
        self._div_links: list[str] = []

    # ---- helpers
    def _close_cell(self):
        if self._cell is not None:
            text = "".join(self._cell)
            if self._in_header_tr:
                self.headers.append(text)
            elif self._row is not None:
                self._row.append(text)
            self._cell = None

    def _close_row(self):
        self._close_cell()
        if self._row is not None:
            self.rows.append(self._row)
            self._row = None

    # ---- events
    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        cls = a.get("class") or ""
        if tag in ("ul", "div") and PAGINAT_RE.search(cls):
            self.pagination_count += 1
        if tag == "a" and "href" in a:
            href = a.get("href") or ""
            low = href.lower()
            if "download" in low or "export" in low:
                self.export_links.append(href)
            if self._ul_open is not None:
                self._ul_links.append(href)
            if self._div_open is not None:
                self._div_links.append(href)
        if tag == "ul":
            if self._ul_open is not None:
                self._ul_open[0] += 1
            elif not self._ul_done and "pagination" in cls.split():
                self._ul_open = [1]
        if tag == "div":
            if self._div_open is not None:
                self._div_open[0] += 1
            elif not self._div_done and PAGINAT_RE.search(cls):
                self._div_open = [1]
        if tag == "table":
            if self._table_state == 0:
                self._table_state, self._table_depth = 1, 1
                return
            if self._table_state == 1:
                self._table_depth += 1
        if self._table_state != 1:
            return
        if tag == "tr":
            self.table_rows += 1
        if self._table_depth != 1:
            return
        if tag == "thead" and not self._thead_seen:
            self._thead_seen = self._in_thead = True
        elif tag == "tbody" and not self._tbody_seen:
            self._tbody_seen = self._in_tbody = True
        elif tag == "tr":
            if self._in_thead and not self._header_tr_done and not self._in_header_tr:
                self._in_header_tr = True
            elif self._in_tbody:
                self._close_row()
                self._row = []
        elif tag in ("td", "th"):
            if self._in_header_tr or (self._in_tbody and self._row is not None):
                self._close_cell()
                self._cell = []

    def handle_endtag(self, tag):
        if tag == "ul" and self._ul_open is not None:
            self._ul_open[0] -= 1
            if self._ul_open[0] == 0:
                self._ul_open, self._ul_done = None, True
        if tag == "div" and self._div_open is not None:
            self._div_open[0] -= 1
            if self._div_open[0] == 0:
                self._div_open, self._div_done = None, True
        if self._table_state != 1:
            return
        if tag == "table":
            self._table_depth -= 1
            if self._table_depth == 0:
                self._close_row()
                self._table_state = 2
            return
        if self._table_depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            if self._in_header_tr:
                self._close_cell()
                self._in_header_tr, self._header_tr_done = False, True
            elif self._in_tbody:
                self._close_row()
        elif tag == "thead":
            self._close_cell()
            self._in_thead = self._in_header_tr = False
            self._header_tr_done = True
        elif tag == "tbody":
            self._close_row()
            self._in_tbody = False

    def handle_data(self, data):
        piece = data.strip()
        if self._cell is not None and piece:
            self._cell.append(piece)
        if piece and len(self.summary) < 5 and SUMMARY_RE.search(data):
            self.summary.append(piece)


def parse_page(body: str) -> dict:
    """Records of the first table, pagination links and layout facts of a page.

    A record maps header to cell text.  Marked sections (``<![...>``) are
    comments to a browser and are left out before parsing.
    """
    p = _PageParser()
    p.feed(MARKED_SECTION.sub("", body))
    p.close()
    p._close_row()
    records = []
    for row in p.rows:
        if any(row):
            names = [*p.headers[:len(row)], *(f"Column_{i + 1}" for i in range(len(p.headers), len(row)))]
            records.append(dict(zip(names, row)))
    links = p._ul_links if p._ul_done or p._ul_open is not None else p._div_links
    return {"records": records, "links": links, "export_links": p.export_links,
            "pagination_count": p.pagination_count, "summary_texts": p.summary,
            "first_table_rows": p.table_rows}


PARTS = StructType([
    StructField("records", ArrayType(MapType(StringType(), StringType()))),
    StructField("links", ArrayType(StringType())),
    StructField("export_links", ArrayType(StringType())),
    StructField("pagination_count", IntegerType()),
    StructField("summary_texts", ArrayType(StringType())),
    StructField("first_table_rows", IntegerType())])


def _page_parts(body: str | None) -> dict:
    return parse_page(body or "")


# Pages pass in small pickled batches: an Arrow batch counts rows, not bytes, so it would
# hold the bodies and records of thousands of pages at once.  Spark repeats a
# deterministic function wherever its result is used.
page_parts_udf = F.udf(_page_parts, PARTS, useArrow=False).asNondeterministic()
