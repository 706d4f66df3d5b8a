"""What the keep-first table hides: how ads change, how long they stay listed, and how well the
site's pages fill the listing columns.

One ad may hold a tenth of all landed pages and one URL may carry many codes, so everything
here is reduced inside the tasks before it meets by ad, URL or visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from akinita import schema
from akinita.functions import values as V
from akinita.functions import vocab
from akinita.operators import clean as C
from akinita.operators import discover as D
from akinita.operators import extract as X
from akinita.session import materialize

# Columns whose text can fail to convert, with what is NULL then.
CONVERTED = {c: [c] for c in ("area", "price", "price_per_sqm", "floor", "bedrooms", "bathrooms",
                              "available_date", "construction_year", "renovation_year")}
CONVERTED |= {"upload_date": ["upload_day"], "coordinates": ["lat", "lon"]}
COVERED_COLUMNS = [*vocab.LABELLED_COLUMNS, "name", "description", "coordinates"]

# Columns that may change without making a new version: the site renews them by itself.
UNSTABLE = {"upload_date", "visits"}
STATE_COLUMNS = [c for c in schema.STORED_COLUMNS if c not in UNSTABLE]
SLICE_SECONDS = 86_400


def accepted_pages(ad_pages: DataFrame, *keep: str) -> DataFrame:
    """Accepted rows of the corrected cleaning with working columns of the raw record."""
    return (C.judge_raw(X.raw_records(ad_pages), compat=False, keep=keep)
            .where(F.col("reject_reason").isNull()).drop("reject_reason", "raw_attrs"))


def column_coverage(ad_pages: DataFrame) -> DataFrame:
    """``(crawl_id, column, pages, present, failed)``: per visit how many accepted pages state a
    column, and on how many of these the value failed to convert.

    The flags of a page stay in one row, and one aggregate counts all of them."""
    stated = F.array(*(F.col("name_corrected" if c == "name" else c).isNotNull()
                       for c in COVERED_COLUMNS))
    pages = C.judge_raw(X.raw_records(ad_pages).withColumn("present", stated), compat=False,
                        keep=["present"]).where(F.col("reject_reason").isNull())
    counts = []
    for i, column in enumerate(COVERED_COLUMNS):
        present, missing = F.col("present")[i], F.lit(False)
        for value in CONVERTED.get(column, []):
            missing = missing | F.col(value).isNull()
        counts += [F.count_if(present).alias(f"p{i}"), F.count_if(present & missing).alias(f"f{i}")]
    visits = pages.groupBy("crawl_id").agg(F.count("*").alias("pages"), *counts)
    rows = F.array(*(F.struct(F.lit(c).alias("column"), F.col(f"p{i}").alias("present"),
                              F.col(f"f{i}").alias("failed")) for i, c in enumerate(COVERED_COLUMNS)))
    return (visits.select("crawl_id", "pages", F.explode(rows).alias("row"))
            .select("crawl_id", "row.column", "pages", "row.present", "row.failed"))


def listing_lifetimes(ad_pages: DataFrame, index_pages: DataFrame, crawls: DataFrame) -> DataFrame:
    """``(code, first_seen, last_seen, days, price_changed)`` of every code that stood on a kept
    listing page. A sighting of a URL counts for each code that an accepted page of it carries;
    visits that stopped early count like others, as a missing card proves nothing.

    Sightings are reduced to one row a URL and pages to one a URL and code before they meet."""
    pages = D.until_first_empty_page(D.index_page_cards(index_pages))
    seen = D.page_links(pages, crawls, "seen_at").groupBy("url").agg(
        F.min("seen_at").alias("first"), F.max("seen_at").alias("last"))
    codes = accepted_pages(ad_pages).where(F.col("code").isNotNull()).groupBy("url", "code").agg(
        F.min("price").alias("low"), F.max("price").alias("high"))
    found = codes.join(seen, "url", "left").groupBy("code").agg(
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        (F.max("high") - F.min("low") > 0.005).alias("price_changed"))
    days = F.datediff(V.utc_date(F.col("last_seen")), V.utc_date(F.col("first_seen")))
    return found.where(F.col("first_seen").isNotNull()).select(
        "code", "first_seen", "last_seen", days.alias("days"),
        F.coalesce("price_changed", F.lit(False)).alias("price_changed"))


def listing_versions(ad_pages: DataFrame, folder: str, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Every state an ad was in: ``ad`` (its code, else its URL), ``version``, ``valid_from``,
    ``valid_to``, ``pages`` and the listing columns of the state's first page.

    An ad's pages are ordered by fetch time and cut into time slices. Runs of equal states are
    found within each slice; one summary row a slice then tells whether its first run continues
    the last one before it and how many versions came earlier. Only summaries meet by ad, so an
    ad with a large share of all pages is never in one task. ``folder`` takes the runs."""
    state = F.sha2(F.to_json(F.struct(*STATE_COLUMNS)), 256)
    pages = accepted_pages(ad_pages, "fetched_at").select(
        F.coalesce("code", "url").alias("ad"),
        F.floor(F.unix_seconds("fetched_at") / slice_seconds).alias("slice"),
        state.alias("state"), F.col("fetched_at").alias("valid_from"), *schema.LISTING_COLUMNS)
    own = Window.partitionBy("ad", "slice").orderBy("valid_from", "seq")
    whole = Window.partitionBy("ad", "slice")
    starts = (pages.withColumns({"place": F.row_number().over(own), "n": F.count("*").over(whole),
                                 "before": F.lag("state").over(own)})
              .where(~F.col("state").eqNullSafe(F.col("before"))))
    runs = materialize(
        starts.withColumns({
            "run": F.row_number().over(own), "next_from": F.lead("valid_from").over(own),
            "pages": F.coalesce(F.lead("place").over(own), F.col("n") + 1) - F.col("place")})
        .drop("place", "n", "before"), folder)

    ad = Window.partitionBy("ad").orderBy("slice")
    earlier = ad.rowsBetween(Window.unboundedPreceding, -1)
    later = ad.rowsBetween(1, Window.unboundedFollowing)
    slices = (runs.groupBy("ad", "slice").agg(
        F.max("run").alias("runs"), F.min_by("state", "run").alias("first"),
        F.max_by("state", "run").alias("last"), F.min("valid_from").alias("first_from"),
        F.min(F.when(F.col("run") == 2, F.col("valid_from"))).alias("second_from"))
        .withColumn("continues", F.coalesce(F.col("first") == F.lag("last").over(ad), F.lit(False)))
        .withColumn("new_from", F.when(F.col("continues"), F.col("second_from"))
                    .otherwise(F.col("first_from")))
        .select("ad", "slice", "continues", F.coalesce(F.sum(
            F.col("runs") - F.col("continues").cast("int")).over(earlier), F.lit(0)).alias("earlier"),
            F.first("new_from", ignorenulls=True).over(later).alias("later_from")))
    placed = (runs.join(slices, ["ad", "slice"])
              .withColumn("version", F.col("earlier") + F.col("run") - F.col("continues").cast("int"))
              .withColumn("joined", F.col("continues") & (F.col("run") == 1)))
    more = placed.where("joined").groupBy("ad", "version").agg(F.sum("pages").alias("more"))
    return placed.where("NOT joined").join(more, ["ad", "version"], "left").select(
        "ad", F.col("version").cast("long").alias("version"), "valid_from",
        F.coalesce("next_from", "later_from").alias("valid_to"),
        (F.col("pages") + F.coalesce("more", F.lit(0))).cast("long").alias("pages"),
        *schema.LISTING_COLUMNS)
