"""Streaming link discovery over arriving listing pages.

Each micro-batch parses its own listing pages and keeps their cards. For the visits it touches,
the sightings (a visit's kept links at their first card) are worked out again from all their
cards, so a late page of an old visit corrects them. Cards and sightings lie in hash buckets by
visit (:mod:`akinita.sources.buckets`), so the number of files follows the micro-batches, not the
visits; a micro-batch becomes visible as a whole and is skipped if it is run again.

The first sighting of a URL across visits, in (start, visit, page, card) order, is a grouped
minimum over the sightings; the starting ledger holds the URLs seen before. Nothing is forgotten,
so no watermark is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from akinita import schema
from akinita.operators import discover as D
from akinita.session import materialize
from akinita.sources.buckets import Buckets
from akinita.streaming.ingest import CARDS
from akinita.streaming.source import read_stream

SIGHTINGS = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("started_at", T.TimestampType()),
    T.StructField("page_no", T.IntegerType()), T.StructField("card_pos", T.IntegerType()),
    T.StructField("crawl_id", T.LongType())])


def sightings_of(cards: DataFrame, crawls: DataFrame) -> DataFrame:
    pages = D.until_first_empty_page(D.chosen_fetches(cards))
    links = D.distinct_links(D.page_links(pages, crawls))
    return (links.join(crawls.select("crawl_id", "started_at"), "crawl_id")
            .select(*SIGHTINGS.names))


def discover_batch(spark: SparkSession, batch: DataFrame, batch_id: int, work: str,
                   crawls: DataFrame) -> None:
    state = Buckets(spark, f"{work}/state")
    if batch_id <= state.batch:
        return
    write = state.start()
    visit = F.col("crawl_id")
    new = materialize(D.scan_fetches(batch).select(*CARDS.names), f"{work}/parsed/{write}")
    touched = state.touched(new, visit)
    # Copies of a fetch are harmless: the earliest status-200 one of a page is chosen.
    state.replace("cards", state.read("cards", CARDS, touched).unionByName(new), visit, touched)
    state.replace("sightings", sightings_of(state.read("cards", CARDS, touched), crawls), visit, touched)
    state.commit(batch_id)


def first_sightings(spark: SparkSession, work: str, ledger: DataFrame) -> DataFrame:
    """One row per URL not in the ledger, with the visit and page that saw it first."""
    first = F.min(F.struct("started_at", "crawl_id", "page_no", "card_pos"))
    return (Buckets(spark, f"{work}/state").read("sightings", SIGHTINGS)
            .join(ledger, "url", "left_anti").groupBy("url").agg(first.alias("f"))
            .select("url", "f.crawl_id", "f.page_no"))


def run_discover_stream(spark: SparkSession, index_pages_path: str, crawls: DataFrame,
                        ledger: DataFrame, work: str, files_per_trigger: int | None = None) -> DataFrame:
    pages = read_stream(spark, index_pages_path, schema.INDEX_PAGES, files_per_trigger)
    q = (pages.writeStream
         .foreachBatch(lambda df, bid: discover_batch(spark, df, bid, work, crawls))
         .option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return first_sightings(spark, work, ledger)
