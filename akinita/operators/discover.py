"""Link discovery over landed listing pages.

A visit (crawl) requests listing pages 1, 2, ... of one feed until a page has no ad
cards. From the landed pages we rebuild what such a run saw:

* per visit and page number, the earliest status-200 fetch counts (replays and retries
  collapse); a page number with no 200 fetch failed, which is not an empty page;
* pages from the first empty one onward lie past the end of the listing;
* every card of a kept page contributes the link of its image, prefixed by the site.

Listing pages are parsed once, before any shuffle, so only the compact card lists move
between executors. All per-visit work is keyed by ``crawl_id``; the number of pages per
visit is bounded by the site, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from akinita.functions.html_stage import scan_index_pages


def scan_fetches(index_pages: DataFrame) -> DataFrame:
    """Every landed fetch of a listing page with its parsed cards instead of its HTML."""
    return scan_index_pages(
        index_pages.select("crawl_id", "page_no", "status", "fetched_at", "html"))


def index_page_cards(index_pages: DataFrame) -> DataFrame:
    """:func:`chosen_fetches` of landed listing pages."""
    return chosen_fetches(scan_fetches(index_pages))


def chosen_fetches(scanned: DataFrame) -> DataFrame:
    """One row per landed (crawl_id, page_no): ``ok``, the cards of its chosen fetch and its
    time ``seen_at``.

    ``cards`` is NULL for a failed page (no status-200 fetch), else the cards
    (``card_pos``, ``href``, ``linked``) of the earliest status-200 fetch; a fetch
    without a body has no cards. Copies of one fetch are identical, so which of them is
    taken does not matter.
    """
    good = F.col("status") == 200
    # One shuffle of the compact card lists by visit serves both the per-page choice
    # below and every later per-visit step (end of listing, first occurrences).
    scanned = scanned.repartition("crawl_id")
    return (scanned
            .groupBy("crawl_id", "page_no")
            .agg(F.max(good).alias("ok"),
                 F.min_by(F.when(good, F.col("cards")), F.when(good, F.col("fetched_at")))
                 .alias("cards"),
                 F.min(F.when(good, F.col("fetched_at"))).alias("seen_at")))


def mark_end_of_listing(pages: DataFrame) -> DataFrame:
    """Add ``end_page`` (first page of the visit whose chosen fetch has no card) and
    ``kept`` (the page lies before it, or the visit has no empty page)."""
    empty = F.col("ok") & (F.size("cards") == 0)
    end_page = F.min(F.when(empty, F.col("page_no"))).over(Window.partitionBy("crawl_id"))
    return (pages.withColumn("end_page", end_page)
            .withColumn("kept", F.col("end_page").isNull() | (F.col("page_no") < F.col("end_page"))))


def until_first_empty_page(pages: DataFrame) -> DataFrame:
    """Pages of each visit before its first empty page; failed pages are kept."""
    return mark_end_of_listing(pages).where("kept").drop("kept", "end_page")


def page_links(pages: DataFrame, crawls: DataFrame, *more: str) -> DataFrame:
    """One row per card with a link: ``crawl_id, page_no, card_pos, url``, and the page's columns
    named in ``more``.

    The URL is the visit's site followed by the card's href, as plain concatenation.
    """
    cards = (pages.where(F.col("cards").isNotNull())
             .select("crawl_id", "page_no", *more, F.explode("cards").alias("card"))
             .where(F.col("card.href").isNotNull())
             .select("crawl_id", "page_no", *more, F.col("card.card_pos").alias("card_pos"),
                     F.col("card.href").alias("href")))
    return (cards.join(crawls.select("crawl_id", "site"), "crawl_id")
            .select("crawl_id", "page_no", "card_pos",
                    F.concat(F.col("site"), F.col("href")).alias("url"), *more))


def kept_links(index_pages: DataFrame, crawls: DataFrame) -> DataFrame:
    """Links on the kept pages of every visit, repeats included."""
    return page_links(until_first_empty_page(index_page_cards(index_pages)), crawls)


def new_urls(links: DataFrame, ledger: DataFrame) -> DataFrame:
    """Links whose URL is not a ledger string (exact comparison, no normalisation)."""
    return links.join(ledger.select("url"), "url", "left_anti")


def distinct_links(links: DataFrame) -> DataFrame:
    """First occurrence (smallest page_no, card_pos) of each URL per visit, with the
    number of cards carrying it. Partial aggregation keeps the shuffle small even for
    the promoted card that repeats on every page."""
    first = F.min(F.struct("page_no", "card_pos"))
    return (links.groupBy("crawl_id", "url")
            .agg(first.alias("first"), F.count(F.lit(1)).alias("occurrences"))
            .select("crawl_id", "url", F.col("first.page_no").alias("page_no"),
                    F.col("first.card_pos").alias("card_pos"), "occurrences"))


def discover_new_urls(index_pages: DataFrame, crawls: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per visit, each link the ledger does not hold, at its first occurrence."""
    firsts = distinct_links(kept_links(index_pages, crawls)).drop("occurrences")
    return new_urls(firsts, ledger).select("crawl_id", "url", "page_no", "card_pos")


def crawl_frontier(crawls: DataFrame, index_pages: DataFrame) -> DataFrame:
    """Listing URLs each visit requests, page 1 up to its highest landed page."""
    last = index_pages.groupBy("crawl_id").agg(F.max("page_no").alias("n"))
    frontier = (crawls.join(last, "crawl_id")
                .where(F.col("n") >= 1)
                .select("crawl_id", "site", "category", "pref",
                        F.explode(F.sequence(F.lit(1), F.col("n"))).alias("page_no")))
    url = F.format_string("%s/category/%s?pref=%d&page=%d&ads-per-page=100",
                          "site", "category", "pref", "page_no")
    return frontier.select("crawl_id", "page_no", url.alias("url"))


def crawl_health(crawls: DataFrame, index_pages: DataFrame) -> DataFrame:
    """Per visit: page failures, where the listing ended, and the cards found."""
    pages = mark_end_of_listing(index_page_cards(index_pages))
    kept_cards = F.when(F.col("kept") & F.col("cards").isNotNull(), F.col("cards"))
    per_page = pages.select(
        "crawl_id", "page_no", "ok", "end_page", "kept",
        F.size(F.coalesce(kept_cards, F.array())).alias("n_cards"),
        F.size(F.filter(F.coalesce(kept_cards, F.array()), lambda c: ~c["linked"]))
        .alias("n_unlinked"))
    summary = per_page.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(~F.col("ok")).alias("failed_pages"),
        F.min("end_page").alias("end_page"),
        F.count_if(F.col("page_no") > F.col("end_page")).alias("past_end_pages"),
        F.sum("n_cards").alias("cards"),
        F.sum("n_unlinked").alias("cards_without_link"))
    links = (page_links(pages.where("kept"), crawls)
             .groupBy("crawl_id").agg(F.count_distinct("url").alias("links")))
    return (crawls.select("crawl_id", F.col("finished_at").isNull().alias("stopped"))
            .join(summary, "crawl_id", "left")
            .join(links, "crawl_id", "left")
            .select("crawl_id", "stopped",
                    F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
                    F.coalesce("failed_pages", F.lit(0)).cast("bigint").alias("failed_pages"),
                    F.col("end_page").cast("int").alias("end_page"),
                    F.coalesce("past_end_pages", F.lit(0)).cast("bigint").alias("past_end_pages"),
                    F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"),
                    F.coalesce("cards_without_link", F.lit(0)).cast("bigint").alias("cards_without_link"),
                    F.coalesce("links", F.lit(0)).cast("bigint").alias("links")))
