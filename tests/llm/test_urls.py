"""Explicit URL rules by hand-worked cases, mined rules on planted tokens."""

from harvestcast.llm.urls import url_filter

URLS = {
    1: ("https://Shop.Example.COM/en/a?x#y", "shop.example.com", "/en/a", "example.com/en/", "block"),
    2: ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
    3: ("http://a.www.example.com/en/z", "a.www.example.com", "/en/z", "www.example.com/en/", "allow"),
    4: ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    5: ("http://x.net/fr/1", "x.net", "/fr/1", "net/fr/", "block"),
    6: ("http://x.net/FR/1", "x.net", "/FR/1", None, "allow"),
    7: ("http://x.com", "x.com", "", None, "allow"),
    8: ("http://x.com?a=/b", "x.com", "", None, "allow"),
    9: (None, "", "", None, "allow"),
    10: ("x.com/en/", "", "", None, "allow"),
    11: ("", "", "", None, "allow"),
    12: ("a://b://c/d", "b:", "//c/d", None, "allow"),
    13: ("http://ÄB.org/é", "Äb.org", "/é", None, "allow"),
}


def test_rules_by_hand(spark):
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in URLS.items()], "page_id long, url string, rule string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter(pages, labels).collect()}
    assert rows == {i: u[1:] for i, u in URLS.items()}
    assert url_filter(pages.limit(0), labels).count() == 0


def test_mined_combination_blocks_only_pages_with_all_its_tokens(spark):
    """`free` and `slots` are bad together and harmless alone."""
    hosts = ["free-slots", "free-books", "slots-parts", "plain"]
    pages = spark.createDataFrame([(i, f"http://{hosts[i % 4]}.org/p/{i}") for i in range(800)], "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), None if i % 3 else 0) for i in range(400)],
                                   "doc_id long, quality int, toxic int")
    verdicts = {r.page_id: r.verdict for r in url_filter(pages, labels).collect()}
    assert verdicts == {i: "allow" if i % 4 else "block" for i in range(800)}
