"""Runnable jobs: each reads the landed tables from one folder and returns a DataFrame.

Every job takes ``(spark, folder)`` where ``folder`` holds ``crawls``, ``index_pages``,
``ad_pages``, ``ledger`` and ``stored_listings`` as Parquet. Jobs that write (snapshot,
CSV export, runs, replays, streams) write into a fresh folder below the session's state
root (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from akinita import schema
from akinita.functions import values as V
from akinita.functions import vocab
from akinita.operators import clean as C
from akinita.operators import discover as D
from akinita.operators import estimates as price_model
from akinita.operators import extract as X
from akinita.operators import history as H
from akinita.operators import merge as M
from akinita.plans import ingest as I
from akinita.session import materialize, new_work_dir, table_path
from akinita.sources import landed
from akinita.sources import ledger as L
from akinita.sources import store as S


# --- inputs -----------------------------------------------------------------------------

def _crawls(spark, folder):
    return landed.read_crawls(spark, table_path(folder, "crawls"))


def _index(spark, folder):
    return landed.read_index_pages(spark, table_path(folder, "index_pages"))


def _ads(spark, folder):
    return landed.read_ad_pages(spark, table_path(folder, "ad_pages"))


def _ledger(spark, folder):
    return L.read_ledger(spark, table_path(folder, "ledger"))


def _store(spark, folder, purpose):
    return I.Store(table_path(folder, "stored_listings"), table_path(folder, "ledger"),
                   new_work_dir(spark, purpose))


def _even_records(spark, folder):
    """Raw records of usable fetches whose cells pair up."""
    return X.raw_records(_ads(spark, folder)).where(~F.col("odd"))


def _first_visit(spark, folder) -> int:
    """The earliest visit (by start, then id): the run a store at span start takes next."""
    row = (_crawls(spark, folder).select("crawl_id", "started_at")
           .orderBy("started_at", "crawl_id").first())
    return int(row["crawl_id"])


# --- discovery --------------------------------------------------------------------------

def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    pages = D.index_page_cards(_index(spark, folder))
    return D.page_links(pages, _crawls(spark, folder))


def until_first_empty_page(spark: SparkSession, folder: str) -> DataFrame:
    pages = D.until_first_empty_page(D.index_page_cards(_index(spark, folder)))
    return pages.select("crawl_id", "page_no", "ok")


def new_urls(spark: SparkSession, folder: str) -> DataFrame:
    links = D.kept_links(_index(spark, folder), _crawls(spark, folder))
    return D.new_urls(links, _ledger(spark, folder)).select("crawl_id", "page_no", "card_pos", "url")


def distinct_links(spark: SparkSession, folder: str) -> DataFrame:
    return D.distinct_links(D.kept_links(_index(spark, folder), _crawls(spark, folder)))


def discover_new_urls(spark: SparkSession, folder: str) -> DataFrame:
    return D.discover_new_urls(_index(spark, folder), _crawls(spark, folder), _ledger(spark, folder))


def unfetched_links(spark: SparkSession, folder: str) -> DataFrame:
    found = discover_new_urls(spark, folder)
    ads = _ads(spark, folder).select("url", "crawl_id")
    missing = found.join(ads.distinct(), ["url", "crawl_id"], "left_anti")
    fetched_anywhere = ads.select("url").distinct().withColumn("later_fetched", F.lit(True))
    return (missing.join(fetched_anywhere, "url", "left")
            .select("crawl_id", "url", F.coalesce("later_fetched", F.lit(False)).alias("later_fetched")))


def crawl_frontier(spark: SparkSession, folder: str) -> DataFrame:
    return D.crawl_frontier(_crawls(spark, folder), _index(spark, folder))


CRAWL_FRONTIER_SQL = """
SELECT c.crawl_id, CAST(g.page_no AS INTEGER) AS page_no,
       c.site || '/category/' || c.category || '?pref=' || c.pref || '&page=' || g.page_no
       || '&ads-per-page=100' AS url
FROM crawls c
JOIN (SELECT crawl_id, max(page_no) AS n FROM index_pages GROUP BY crawl_id) m USING (crawl_id)
CROSS JOIN LATERAL (SELECT unnest(generate_series(1, m.n)) AS page_no) g
"""


def crawl_health(spark: SparkSession, folder: str) -> DataFrame:
    return D.crawl_health(_crawls(spark, folder), _index(spark, folder))


# --- landed pages and ledger ------------------------------------------------------------

def read_landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    return landed.read_landed_pages(spark, table_path(folder, "ad_pages"),
                                    new_work_dir(spark, "landed") + "/surplus")


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder)


# White space a ledger line loses at either end (Unicode white space code points).
_WHITE = [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233,
          8239, 8287, 12288]
READ_LEDGER_SQL = f"""
SELECT DISTINCT trim(url, {' || '.join(f'chr({c})' for c in _WHITE)}) AS url
FROM ledger
WHERE trim(url, {' || '.join(f'chr({c})' for c in _WHITE)}) <> ''
"""


def usable_pages(spark: SparkSession, folder: str) -> DataFrame:
    # Copies of a landing are identical: distinct rows are distinct fetches.
    return _ads(spark, folder).where(landed.usable()).select("seq", "url", "crawl_id").distinct()


# Plain SQL stating the same result, over the landed tables as views under their names.
USABLE_PAGES_SQL = """
SELECT DISTINCT seq, url, crawl_id FROM ad_pages WHERE status = 200 AND html IS NOT NULL
"""


def _fetch_summary(spark, folder):
    # Copies of a landing are identical, so distinct rows are distinct fetches; a distinct
    # over these fixed columns runs as a hash aggregate.
    return _ads(spark, folder).select("url", "crawl_id", "seq", "status").distinct()


def duplicate_fetches(spark: SparkSession, folder: str) -> DataFrame:
    per_url = _fetch_summary(spark, folder).groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("status") == 200).alias("ok_fetches"),
        F.count_distinct("crawl_id").alias("visits"),
        F.min(F.when(F.col("status") == 200, F.col("seq"))).alias("first_ok_seq"))
    return per_url.where(F.col("fetches") >= 2)


DUPLICATE_FETCHES_SQL = """
WITH f AS (SELECT DISTINCT url, crawl_id, seq, status FROM ad_pages)
SELECT url, count(*) AS fetches,
       count(*) FILTER (WHERE status = 200) AS ok_fetches,
       count(DISTINCT crawl_id) AS visits,
       min(seq) FILTER (WHERE status = 200) AS first_ok_seq
FROM f GROUP BY url HAVING count(*) >= 2
"""


def failed_fetch_retries(spark: SparkSession, folder: str) -> DataFrame:
    per_url = _fetch_summary(spark, folder).groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("status") == 200).alias("any_ok"),
        F.max_by(F.struct("status", "crawl_id"), F.col("seq")).alias("last"))
    return (per_url.where(~F.col("any_ok"))
            .select("url", "attempts", F.col("last.status").alias("last_status"),
                    F.col("last.crawl_id").alias("last_crawl_id")))


FAILED_FETCH_RETRIES_SQL = """
WITH f AS (SELECT DISTINCT url, crawl_id, seq, status FROM ad_pages)
SELECT url, count(*) AS attempts, arg_max(status, seq) AS last_status,
       arg_max(crawl_id, seq) AS last_crawl_id
FROM f GROUP BY url HAVING count(*) FILTER (WHERE status = 200) = 0
"""


# --- extraction -------------------------------------------------------------------------

def strip_html(spark: SparkSession, folder: str) -> DataFrame:
    return X.parsed_fetches(_ads(spark, folder), keep_text=True).select("seq", "text")


def table_cells(spark: SparkSession, folder: str) -> DataFrame:
    return X.parsed_fetches(_ads(spark, folder)).select("seq", F.col("table_cells").alias("cells"))


def definition_cells(spark: SparkSession, folder: str) -> DataFrame:
    return X.parsed_fetches(_ads(spark, folder)).select("seq", F.col("list_cells").alias("cells"))


def trim_cells(spark: SparkSession, folder: str) -> DataFrame:
    return X.with_cells(X.parsed_fetches(_ads(spark, folder))).select("seq", "cells")


def pair_cells(spark: SparkSession, folder: str) -> DataFrame:
    return X.with_cells(X.parsed_fetches(_ads(spark, folder))).select("seq", "odd", "pairs")


def attribute_map(spark: SparkSession, folder: str) -> DataFrame:
    return X.with_cells(X.parsed_fetches(_ads(spark, folder))).select("seq", "attrs")


def canonical_columns(spark: SparkSession, folder: str) -> DataFrame:
    raw = X.with_canonical_columns(X.with_cells(X.parsed_fetches(_ads(spark, folder))))
    return raw.select("seq", *vocab.LABELLED_COLUMNS, "extra")


def extract_title(spark: SparkSession, folder: str) -> DataFrame:
    return X.raw_records(_ads(spark, folder)).select("seq", "name", "name_corrected")


def extract_description(spark: SparkSession, folder: str) -> DataFrame:
    return X.raw_records(_ads(spark, folder)).select("seq", "description")


def extract_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return X.raw_records(_ads(spark, folder)).select("seq", "coordinates", "lat", "lon")


def extract_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_attributes(_ads(spark, folder))


# --- field cleaning ---------------------------------------------------------------------

def require_fields(spark: SparkSession, folder: str) -> DataFrame:
    r = _even_records(spark, folder)
    return r.select("seq", F.col("price").isNotNull().alias("has_price"),
                    F.col("area").isNotNull().alias("has_area"),
                    (F.col("price").isNotNull() & F.col("area").isNotNull()).alias("passes"))


def flag_negotiable(spark: SparkSession, folder: str) -> DataFrame:
    r = _even_records(spark, folder).where(F.col("price").isNotNull())
    return r.select("seq", V.is_negotiable(F.col("price")).alias("negotiable"),
                    V.price_text(F.col("price")).alias("price_text"))


def parse_price(spark: SparkSession, folder: str) -> DataFrame:
    r = _even_records(spark, folder).where(F.col("price").isNotNull())
    t = V.price_text(F.col("price"))
    return r.select("seq", V.parse_price(t, True).alias("price"),
                    V.parse_price(t, False).alias("price_corrected"))


def parse_area(spark: SparkSession, folder: str) -> DataFrame:
    r = _even_records(spark, folder).where(F.col("area").isNotNull())
    return r.select("seq", V.parse_area(F.col("area"), True).alias("area"),
                    V.parse_area(F.col("area"), False).alias("area_corrected"))


def range_midpoint(spark: SparkSession, folder: str) -> DataFrame:
    r = _even_records(spark, folder).where(V.drop_separators(F.col("area")).contains("-"))
    return r.select("seq", F.col("area").alias("area_text"),
                    V.midpoint(V.drop_separators(F.col("area"))).alias("midpoint"))


def parse_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    r = _even_records(spark, folder).where(F.col("price_per_sqm").isNotNull())
    return r.select("seq", V.parse_unit_price(F.col("price_per_sqm")).alias("price_per_sqm"))


def derive_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    r = C.with_numbers(_even_records(spark, folder), compat=False)
    r = r.where(F.col("price_v").isNotNull() & F.col("area_v").isNotNull())
    return r.select("seq", "stated", F.col("unit_v").alias("price_per_sqm"))


def _passing(spark, folder):
    return _even_records(spark, folder).where(F.col("price").isNotNull() & F.col("area").isNotNull())


def valid_numbers(spark: SparkSession, folder: str) -> DataFrame:
    reason = (F.when(F.col("price_v").isNull(), "bad_price").when(F.col("area_v").isNull(), "bad_area")
              .when(F.col("unit_v").isNull(), "bad_unit_price"))
    compat = C.with_numbers(_passing(spark, folder), True).withColumn("reason", reason)
    return C.with_numbers(compat, False).select("seq", "reason", reason.alias("reason_corrected"))


def repair_price(spark: SparkSession, folder: str) -> DataFrame:
    def repaired(compat):
        whole = F.col("price_v").isNotNull() & F.col("area_v").isNotNull() & F.col("unit_v").isNotNull()
        return F.when(whole, C.repaired_price(compat))
    compat = C.with_numbers(_passing(spark, folder), True).withColumn("repaired", repaired(True))
    return C.with_numbers(compat, False).select("seq", F.col("repaired").alias("price"),
                                                repaired(False).alias("price_corrected"))


def offers_only(spark: SparkSession, folder: str) -> DataFrame:
    tx = F.col("transaction")
    r = _even_records(spark, folder)
    return r.select("seq", "transaction",
                    F.when(tx.isNull(), "missing_transaction")
                    .when(tx.isin(*vocab.NOT_OFFERS), "not_offer").alias("reason"))


def parse_floor(spark: SparkSession, folder: str) -> DataFrame:
    r = _even_records(spark, folder).where(F.col("floor").isNotNull())
    return r.select("seq", V.parse_floor(F.col("floor")).alias("floor"))


def parse_upload_date(spark: SparkSession, folder: str) -> DataFrame:
    r = _even_records(spark, folder).where(F.col("upload_date").isNotNull())
    day = V.parse_upload_day(F.col("upload_date"), V.utc_date(F.col("fetched_at")))
    return r.select("seq", "upload_date", day.alias("upload_day"))


def parse_years(spark: SparkSession, folder: str) -> DataFrame:
    r = _even_records(spark, folder)
    return r.select("seq", V.parse_year(F.col("construction_year")).alias("construction_year"),
                    V.parse_year(F.col("renovation_year")).alias("renovation_year"))


def parse_available_date(spark: SparkSession, folder: str) -> DataFrame:
    r = _even_records(spark, folder).where(F.col("available_date").isNotNull())
    return r.select("seq", V.parse_available_date(F.col("available_date"), True).alias("available_date"),
                    V.parse_available_date(F.col("available_date"), False)
                    .alias("available_date_corrected"))


def parse_room_counts(spark: SparkSession, folder: str) -> DataFrame:
    r = _even_records(spark, folder)
    return r.select("seq", V.to_integer(F.col("bedrooms")).alias("bedrooms"),
                    V.to_integer(F.col("bathrooms")).alias("bathrooms"))


def flatten_features(spark: SparkSession, folder: str) -> DataFrame:
    r = _even_records(spark, folder).where(F.col("other").isNotNull())
    return r.select("seq", V.flatten_features(F.col("other")).alias("other"))


def translate_values(spark: SparkSession, folder: str) -> DataFrame:
    r = _even_records(spark, folder)
    cols = [V.translate_column(n, F.col(n), True).alias(n) for n, _ in vocab.TRANSLATED]
    return r.select("seq", *cols, V.energy_lookup(F.col("energy_performance_index"))
                    .alias("energy_performance_index_corrected"))


def translate_building_style(spark: SparkSession, folder: str) -> DataFrame:
    r = _even_records(spark, folder).where(F.col("stone").isNotNull())
    return r.select("seq", "stone", V.replace_all(F.col("stone"), vocab.STONE).alias("stone_corrected"))


# --- cleaning ---------------------------------------------------------------------------

def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_listings(_ads(spark, folder), compat=True)


def clean_listings_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_listings(_ads(spark, folder), compat=False)


def reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return C.reject_quarantine(_ads(spark, folder), compat=True)


def reject_quarantine_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return C.reject_quarantine(_ads(spark, folder), compat=False)


def rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    rejects = C.reject_quarantine(_ads(spark, folder), compat=True)
    return rejects.groupBy("crawl_id", "reject_reason").agg(F.count(F.lit(1)).alias("pages"))


def offer_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Valid offers with price, area and unit price: one row per ad code."""
    accepted = C.clean_listings(_ads(spark, folder), compat=True)
    rows = M.new_order(accepted.withColumn("started_at", F.lit(None).cast("timestamp")),
                       by_visit=False)
    first = M.dedup_first(rows, compat=True)
    return first.select("code", "transaction", "price", "area", "price_per_sqm", "negotiable")


def listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad code, every accepted page across visits: how often and under how many URLs it
    was seen, when first and last, and its first, last, lowest and highest price.

    Keep-first keeps one row per code; this keeps the movement it hides (reposts, price
    changes). All figures are aggregates with partial aggregation, so a code seen on a
    large share of all pages is reduced inside each task."""
    judged = C.judge_raw(X.raw_records(_ads(spark, folder)), compat=False, keep=["fetched_at"])
    rows = judged.where(F.col("reject_reason").isNull() & F.col("code").isNotNull())
    return rows.groupBy("code").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_distinct("url").alias("urls"),
        F.count_distinct("crawl_id").alias("visits"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.min_by("price", "seq").alias("first_price"),
        F.max_by("price", "seq").alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"))


def unit_price_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Unit price per location, property type and transaction over the deduplicated offers
    (corrected cleaning, first accepted page per code): listings, lower quartile, median,
    upper quartile, lowest and highest. Quantiles use ``percentile_approx``, a mergeable
    sketch with partial aggregation, so a crowded location never lands in one task."""
    accepted = C.clean_listings(_ads(spark, folder), compat=False)
    rows = M.new_order(accepted.withColumn("started_at", F.lit(None).cast("timestamp")),
                       by_visit=False)
    offers = M.dedup_first(rows, compat=False).where(F.col("price_per_sqm").isNotNull())
    q = F.percentile_approx("price_per_sqm", [0.25, 0.5, 0.75], 10000)
    return (offers.groupBy("location", "type", "transaction")
            .agg(F.count(F.lit(1)).alias("listings"), q.alias("q"),
                 F.min("price_per_sqm").alias("lowest"), F.max("price_per_sqm").alias("highest"))
            .select("location", "type", "transaction", "listings",
                    F.col("q")[0].alias("lower_quartile"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("upper_quartile"), "lowest", "highest"))


def column_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return H.column_coverage(_ads(spark, folder))


def listing_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    return H.listing_lifetimes(_ads(spark, folder), _index(spark, folder), _crawls(spark, folder))


def listing_versions(spark: SparkSession, folder: str) -> DataFrame:
    return H.listing_versions(_ads(spark, folder), new_work_dir(spark, "versions") + "/runs")


def price_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Each offered ad beside the price that comparable ads suggest, one row per code."""
    pages = H.accepted_pages(_ads(spark, folder))
    first = pages.groupBy("code", F.when(F.col("code").isNull(), F.col("url")).alias("_url")).agg(
        F.min_by(F.struct("seq", "transaction", "type", "location", "condition", "area", "price"),
                 "seq").alias("ad")).select("code", "ad.*")
    return price_model.price_estimates(materialize(first, new_work_dir(spark, "estimates") + "/ads"))


def code_collisions(spark: SparkSession, folder: str) -> DataFrame:
    accepted = C.clean_listings(_ads(spark, folder), compat=True).where(F.col("code").isNotNull())
    per_code = accepted.groupBy("code").agg(
        F.count_distinct("url").alias("urls"), F.count_distinct("seq").alias("pages"),
        F.min_by("url", "seq").alias("first_url"))
    return per_code.where(F.col("urls") >= 2)


def cross_run_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    accepted = C.clean_listings(_ads(spark, folder), compat=True).where(F.col("code").isNotNull())
    new = accepted.groupBy("code").agg(F.count_distinct("seq").alias("new_pages"))
    stored = (S.read_stored_text(spark, table_path(folder, "stored_listings"))
              .where(F.col("code").isNotNull())
              .groupBy("code").agg(F.count(F.lit(1)).alias("stored_rows")))
    return stored.join(new, "code").select("code", "stored_rows", "new_pages")


def _shared_raw(spark, folder, purpose):
    """Raw records written once, for jobs that judge them in both modes."""
    return materialize(X.raw_records(_ads(spark, folder)).drop("table_cells", "list_cells", "cells"),
                       new_work_dir(spark, purpose) + "/raw")


def price_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    raw = _shared_raw(spark, folder, "repair-audit")
    compat = C.judge_raw(raw, True, keep=["price_v"]).where(F.col("reject_reason").isNull())
    changed = compat.where(F.col("price") != F.col("price_v"))
    corrected = C.judge_raw(raw, False).where(F.col("reject_reason").isNull()).select(
        "seq", F.col("price").alias("price_corrected"))
    return (changed.join(corrected, "seq", "left")
            .select("seq", "code", "transaction", "area", "price_per_sqm",
                    F.col("price_v").alias("parsed_price"), "price", "price_corrected"))


def _differs(name, dtype):
    a, b = F.col(f"a.{name}"), F.col(f"b.{name}")
    if dtype == "double":
        close = (F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)))
        same = (a.isNull() & b.isNull()) | (a.isNotNull() & b.isNotNull() & close)
    else:
        same = a.eqNullSafe(b)
    return F.when(~same, F.lit(name))


def compat_differences(spark: SparkSession, folder: str) -> DataFrame:
    raw = _shared_raw(spark, folder, "compat-diff")
    a = C.judge_raw(raw, True).where(F.col("reject_reason").isNull()).drop("reject_reason", "raw_attrs")
    b = C.judge_raw(raw, False).where(F.col("reject_reason").isNull()).drop("reject_reason", "raw_attrs")
    types = dict((n, t.simpleString()) for n, t in schema.LISTING_TYPES)
    both = a.alias("a").join(b.alias("b"), F.col("a.seq") == F.col("b.seq"), "full")
    diffs = F.array_sort(F.filter(F.array(*[_differs(n, types[n]) for n in schema.COMPARED_COLUMNS]),
                                  lambda x: x.isNotNull()))
    in_a, in_b = F.col("a.seq").isNotNull(), F.col("b.seq").isNotNull()
    return both.select(F.coalesce("a.seq", "b.seq").alias("seq"), in_a.alias("accepted"),
                       in_b.alias("accepted_corrected"), F.when(in_a & in_b, diffs).alias("changed"))


def unknown_labels(spark: SparkSession, folder: str) -> DataFrame:
    r = X.with_cells(X.parsed_fetches(_ads(spark, folder))).where(~F.col("odd"))
    entries = r.select("seq", F.explode("attrs").alias("label", "value"))
    known = F.array(*[F.lit(x) for x in vocab.KNOWN_LABELS])
    return (entries.where(~F.array_contains(known, F.col("label")))
            .groupBy("label").agg(F.count_distinct("seq").alias("pages"),
                                  F.count_distinct("value").alias("distinct_values")))


# Greek and Coptic block, and Greek Extended block.
GREEK_LETTER = r"[\x{0370}-\x{03FF}\x{1F00}-\x{1FFF}]"


def untranslated_values(spark: SparkSession, folder: str) -> DataFrame:
    accepted = C.clean_listings(_ads(spark, folder), compat=True)
    pairs = F.array(*[F.struct(F.lit(n).alias("column"), F.col(n).alias("value"))
                      for n, _ in vocab.TRANSLATED])
    cells = accepted.select("seq", F.explode(pairs).alias("p")).select("seq", "p.column", "p.value")
    return (cells.where(F.col("value").rlike(GREEK_LETTER))
            .groupBy("column", "value").agg(F.count_distinct("seq").alias("pages")))


# --- store ------------------------------------------------------------------------------

def load_stored_listings(spark: SparkSession, folder: str) -> DataFrame:
    return S.load_stored_listings(spark, table_path(folder, "stored_listings"))


def export_listings_csv(spark: SparkSession, folder: str) -> DataFrame:
    stored = S.read_stored_text(spark, table_path(folder, "stored_listings")).drop("_file", "_row")
    path = S.export_listings_csv(stored, new_work_dir(spark, "export") + "/listings.csv")
    return S.read_listings_csv(spark, path)


# A snapshot and a CSV round trip both give back the stored rows as they are.
STORED_ROWS_SQL = "SELECT " + ", ".join(schema.STORED_COLUMNS) + " FROM stored_listings"


def safety_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    src = table_path(folder, "stored_listings")
    written = S.snapshot_listings(spark, src, new_work_dir(spark, "snapshot"))
    if written is None:
        return spark.createDataFrame([], schema.STORED_TEXT)
    return S.read_stored_text(spark, written).drop("_file", "_row")


def append_listings(spark: SparkSession, folder: str) -> DataFrame:
    stored = S.load_stored_listings(spark, table_path(folder, "stored_listings"))
    new = C.clean_listings(_ads(spark, folder), compat=True)
    return M.append_listings(stored, new)


def _dedup_first(spark, folder, compat):
    stored = S.typed_from_text(S.read_stored_text(spark, table_path(folder, "stored_listings")))
    new = C.clean_listings(_ads(spark, folder), compat=True)
    rows = (M.stored_order(stored).withColumn("origin", F.lit("stored"))
            .unionByName(M.new_order(new.withColumn("started_at", F.lit(None).cast("timestamp")),
                                     by_visit=False).withColumn("origin", F.lit("new"))))
    return M.dedup_first(rows, compat).drop(*M.ORDER_COLUMNS)


def dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    return _dedup_first(spark, folder, compat=True)


def migrate_stored_listings(spark: SparkSession, folder: str) -> DataFrame:
    from akinita.plans.migrate import migrate_stored
    return migrate_stored(S.typed_from_text(
        S.read_stored_text(spark, table_path(folder, "stored_listings"))))


# --- runs -------------------------------------------------------------------------------

def stale_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Ads that left their feed: URLs listed on the kept pages of some visit but on none
    of the feed's later finished visits, with the last visit that listed them.

    A feed is one (site, category, pref). Visits that stopped early are not taken as
    evidence of absence. Everything is a grouped maximum per (feed, URL) and per feed,
    so no feed or URL is collected into one task."""
    crawls = _crawls(spark, folder)
    feed = ["site", "category", "pref"]
    visits = crawls.select("crawl_id", *feed, "started_at", "finished_at")
    links = I.visit_links(_index(spark, folder), crawls).select("crawl_id", "url")
    seen = links.join(visits, "crawl_id")
    last_seen = seen.groupBy(*feed, "url").agg(
        F.max(F.struct("started_at", "crawl_id")).alias("last"))
    last_finished = (visits.where(F.col("finished_at").isNotNull()).groupBy(*feed)
                     .agg(F.max(F.struct("started_at", "crawl_id")).alias("feed_last")))
    return (last_seen.join(last_finished, feed)
            .where(F.col("last") < F.col("feed_last"))
            .select("url", "pref", F.col("last.crawl_id").alias("last_seen_crawl_id"),
                    F.col("last.started_at").alias("last_seen_at")))


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    crawls, ads = _crawls(spark, folder), _ads(spark, folder)
    found = D.discover_new_urls(_index(spark, folder), crawls, _ledger(spark, folder))
    fetched = I.first_ok_fetch(ads)
    rows = found.join(fetched, ["crawl_id", "url"], "left")
    judged = C.judge(ads, compat=True).select("seq", F.col("reject_reason").isNull().alias("accepted"))
    rows = rows.join(judged, "seq", "left")
    per_visit = rows.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("new_urls"), F.count("seq").alias("fetched"),
        F.count_if(F.col("accepted")).alias("accepted"))
    return (crawls.select("crawl_id").join(per_visit, "crawl_id", "left")
            .select("crawl_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                  for c in ("new_urls", "fetched", "accepted")]))


def ledger_append(spark: SparkSession, folder: str, crawl_id: int | None = None,
                  compat: bool = True) -> DataFrame:
    """Lines the next run (by default the earliest visit) appends to the ledger."""
    store = _store(spark, folder, "ledger-append")
    c = _first_visit(spark, folder) if crawl_id is None else crawl_id
    written = I.run_once(spark, _crawls(spark, folder), _index(spark, folder), _ads(spark, folder),
                         store, c, compat=compat)
    return spark.read.schema(schema.LEDGER).parquet(written["ledger"])


def ingest_run(spark: SparkSession, folder: str, crawl_id: int | None = None,
               compat: bool = True) -> DataFrame:
    """The stored table after the next run (by default the earliest visit)."""
    store = _store(spark, folder, "ingest")
    c = _first_visit(spark, folder) if crawl_id is None else crawl_id
    written = I.run_once(spark, _crawls(spark, folder), _index(spark, folder), _ads(spark, folder),
                         store, c, compat=compat)
    return spark.read.parquet(written["table"]).select(*schema.LISTING_COLUMNS)


def replay_all_runs(spark: SparkSession, folder: str, compat: bool = True) -> DataFrame:
    store = _store(spark, folder, "replay")
    written = I.replay(spark, _crawls(spark, folder), _index(spark, folder), _ads(spark, folder),
                       store, compat=compat)
    return spark.read.parquet(written["table"]).select(*schema.LISTING_COLUMNS)


def replay_csv_store(spark: SparkSession, folder: str, compat: bool = True) -> DataFrame:
    """Every visit applied to a store of plain files: the listings table as CSV with a header and
    the known URLs as text. Returns the merged table as its CSV reads back."""
    root = new_work_dir(spark, "csv-store")
    stored = S.read_stored_text(spark, table_path(folder, "stored_listings"))
    S.export_listings_csv(stored.orderBy("_file", "_row").drop("_file", "_row"), f"{root}/start.csv")
    L.read_ledger_lines(spark, table_path(folder, "ledger")).write.text(f"{root}/known-urls")
    store = I.Store(f"{root}/start.csv", f"{root}/known-urls", f"{root}/store", csv=True)
    written = I.replay(spark, _crawls(spark, folder), _index(spark, folder), _ads(spark, folder),
                       store, compat=compat)
    return store.read_table(spark, written["table"]).select(*schema.LISTING_COLUMNS)


def store_versions(spark: SparkSession, folder: str, compat: bool = True) -> DataFrame:
    """The manifest of a full replay: per visit what it added and the table's size after it. Any
    of these states can be read with :func:`akinita.plans.ingest.listings_at`."""
    written = I.replay(spark, _crawls(spark, folder), _index(spark, folder), _ads(spark, folder),
                       _store(spark, folder, "versions"), compat=compat)
    return spark.read.parquet(written["manifest"])


def run_log(spark: SparkSession, folder: str, compat: bool = True) -> DataFrame:
    store = _store(spark, folder, "replay-log")
    written = I.replay(spark, _crawls(spark, folder), _index(spark, folder), _ads(spark, folder),
                       store, compat=compat)
    return spark.read.parquet(written["run_log"]).select("run_id", "ts", "metric", "value")


def replay_ledger(spark: SparkSession, folder: str, compat: bool = True) -> DataFrame:
    crawls = _crawls(spark, folder)
    start = _ledger(spark, folder)
    links = I.new_link_rows(crawls, _index(spark, folder), _ads(spark, folder), start, compat=compat)
    added = links.where("appended").select("url", F.col("crawl_id").alias("added_by"))
    return start.select("url", F.lit(None).cast("bigint").alias("added_by")).unionByName(added)


# --- streams ----------------------------------------------------------------------------

def clean_stream(spark: SparkSession, folder: str, compat: bool = True) -> DataFrame:
    from akinita.streaming.clean import run_clean_stream
    return run_clean_stream(spark, table_path(folder, "ad_pages"),
                            new_work_dir(spark, "clean-stream"), compat)["accepted"]


def discover_stream(spark: SparkSession, folder: str) -> DataFrame:
    from akinita.streaming.discover import run_discover_stream
    return run_discover_stream(spark, table_path(folder, "index_pages"),
                               _crawls(spark, folder), _ledger(spark, folder),
                               new_work_dir(spark, "discover-stream"))


def ingest_stream(spark: SparkSession, folder: str, compat: bool = True) -> DataFrame:
    from akinita.streaming.ingest import run_ingest_stream
    store = _store(spark, folder, "ingest-stream")
    return run_ingest_stream(spark, table_path(folder, "index_pages"), table_path(folder, "ad_pages"),
                             _crawls(spark, folder), store, compat)
