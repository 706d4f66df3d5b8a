"""Link discovery on small listing pages made up for the test."""

import datetime as dt

import pytest

from akinita import schema
from akinita.operators import discover as D
from tests.helpers import index_html

SITE = "https://ads.example.com"
T0 = dt.datetime(2026, 6, 1, 10, 0, 0)


def _crawls(spark, ids=(1,)):
    return spark.createDataFrame(
        [(c, SITE, "katoikies", 1, T0 + dt.timedelta(days=c), None) for c in ids], schema.CRAWLS)


def _index(spark, rows):
    """rows: (crawl_id, page_no, status, hrefs or None, seconds)."""
    out = []
    for crawl, page, status, hrefs, sec in rows:
        html = None if hrefs is None else index_html(hrefs)
        out.append((crawl, page, f"{SITE}/category/katoikies?pref=1&page={page}&ads-per-page=100",
                    status, T0 + dt.timedelta(seconds=sec), html))
    return spark.createDataFrame(out, schema.INDEX_PAGES)


def test_new_urls_stop_at_first_empty_page(spark):
    index = _index(spark, [(1, 1, 200, ["/a", "/b"], 1), (1, 2, 200, ["/b", "/c"], 2),
                           (1, 3, 200, [], 3), (1, 4, 200, ["/d"], 4)])
    ledger = spark.createDataFrame([(SITE + "/a",)], schema.LEDGER)
    got = D.discover_new_urls(index, _crawls(spark), ledger).orderBy("page_no", "card_pos").collect()
    assert [(r["url"], r["page_no"], r["card_pos"]) for r in got] == [
        (SITE + "/b", 1, 2), (SITE + "/c", 2, 2)]


def test_failed_page_is_not_empty_and_earliest_ok_fetch_counts(spark):
    index = _index(spark, [(1, 1, 200, ["/a"], 1),
                           (1, 2, 503, None, 2),
                           (1, 3, 200, ["/c"], 5), (1, 3, 200, [], 9),
                           (1, 4, 429, None, 3), (1, 4, 200, [], 6),
                           (1, 5, 200, ["/x"], 7)])
    pages = D.until_first_empty_page(D.index_page_cards(index)).orderBy("page_no").collect()
    assert [(r["page_no"], r["ok"]) for r in pages] == [(1, True), (2, False), (3, True)]


def test_cards_without_link_keep_their_position(spark):
    index = _index(spark, [(1, 1, 200, ["/a", None, "/c", "/a"], 1), (1, 2, 200, [], 2)])
    links = D.kept_links(index, _crawls(spark)).orderBy("card_pos").collect()
    assert [(r["card_pos"], r["url"]) for r in links] == [(1, SITE + "/a"), (3, SITE + "/c"),
                                                          (4, SITE + "/a")]
    firsts = D.distinct_links(D.kept_links(index, _crawls(spark))).orderBy("url").collect()
    assert [(r["url"], r["card_pos"], r["occurrences"]) for r in firsts] == [
        (SITE + "/a", 1, 2), (SITE + "/c", 3, 1)]


def test_crawl_health_counts(spark):
    index = _index(spark, [(1, 1, 200, ["/a", None], 1), (1, 2, 500, None, 2),
                           (1, 3, 200, [], 3), (1, 4, 200, ["/z"], 4)])
    row = D.crawl_health(_crawls(spark), index).collect()[0]
    assert (row["pages"], row["failed_pages"], row["end_page"], row["past_end_pages"],
            row["cards"], row["cards_without_link"], row["links"]) == (4, 1, 3, 1, 2, 1, 1)
    assert row["stopped"] is True


def test_crawl_frontier_urls(spark):
    index = _index(spark, [(1, 1, 200, ["/a"], 1), (1, 3, 200, [], 3)])
    got = D.crawl_frontier(_crawls(spark), index).orderBy("page_no").collect()
    assert [r["page_no"] for r in got] == [1, 2, 3]
    assert got[1]["url"] == f"{SITE}/category/katoikies?pref=1&page=2&ads-per-page=100"


def test_ok_fetch_without_body_is_an_empty_page(spark):
    index = _index(spark, [(1, 1, 200, ["/a"], 1), (1, 2, 200, None, 2), (1, 3, 200, ["/c"], 3)])
    pages = D.until_first_empty_page(D.index_page_cards(index)).orderBy("page_no").collect()
    assert [(r["page_no"], r["ok"]) for r in pages] == [(1, True)]
