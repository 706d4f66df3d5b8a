"""From landed ad pages to one raw attribute record per fetch.

The page is parsed once (:mod:`akinita.functions.html_stage`); the rest is array and
map work in Spark:

1. cells: texts of ``td.title``/``td.value`` then of ``dt``/``dd`` in ``dl.attribute``;
2. each cell trimmed of ``( , . ) €``, space and newline at both ends;
3. cells paired by position into (label, value); an odd count cannot be paired;
4. a label-to-value map where the last repeat of a label wins (steps 2-4 run inside
   the parse, which already holds the cells: trivial per-row work that would
   otherwise need nested higher-order functions over the same array);
5. known Greek labels renamed to the listing columns (first alias wins); unknown
   labels kept aside in ``extra``;
6. title, description and map coordinates from the page structure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from akinita.functions import values as V
from akinita.functions import vocab
from akinita.functions.html_stage import scan_ad_pages
from akinita.sources.landed import usable

# Map link prefix of the ad site; stripped as a set of characters, as stored values were.
DEFAULT_MAPS_PREFIX = "https://maps.example.net/place/"


def parsed_fetches(ad_pages: DataFrame, keep_text: bool = False, every: bool = False) -> DataFrame:
    """Usable fetches (status 200 with a body), one per ``seq``, parsed once. With ``every`` the
    others pass through the same scan unparsed; the column ``usable`` tells them apart.

    Replays are dropped after the parse, on the compact extraction rather than on the
    raw HTML, so the shuffle moves cells and texts, not whole pages.
    """
    columns = ["seq", "url", "crawl_id", "fetched_at"]
    if every:
        readable = F.coalesce(usable(), F.lit(False))
        rows = ad_pages.select(*columns, readable.alias("usable"), F.when(readable, F.col("html")).alias("html"))
    else:
        rows = ad_pages.where(usable()).select(*columns, "html")
    return scan_ad_pages(rows, keep_text=keep_text).dropDuplicates(["seq"])


def paired(cells: F.Column) -> F.Column:
    """(label, value) structs from cells 1-2, 3-4, ...; NULL when the count is odd."""
    evens = F.filter(cells, lambda x, i: i % 2 == 0)
    odds = F.filter(cells, lambda x, i: i % 2 == 1)
    pairs = F.arrays_zip(evens, odds).cast("array<struct<label:string,value:string>>")
    return F.when(F.size(cells) % 2 == 0, pairs)


def _labels_array(labels):
    return F.array(*[F.lit(x) for x in labels])


def canonical_value(attrs: F.Column, labels) -> F.Column:
    return F.coalesce(*[F.try_element_at(attrs, F.lit(label)) for label in labels])


def unknown_labels_map(attrs: F.Column) -> F.Column:
    known = _labels_array(vocab.KNOWN_LABELS)
    return F.map_filter(attrs, lambda k, v: ~F.array_contains(known, k))


def with_cells(parsed: DataFrame) -> DataFrame:
    """Add ``pairs`` to parsed fetches, which carry ``cells`` (trimmed), ``odd`` and
    ``attrs`` (last repeat of a label wins; NULL when the cells do not pair up)."""
    return parsed.withColumn("pairs", paired(F.col("cells")))


def with_page_fields(df: DataFrame, maps_prefix: str = DEFAULT_MAPS_PREFIX) -> DataFrame:
    """Add ``title``-based ``name`` / ``name_corrected``, ``description``,
    ``coordinates``, ``lat`` and ``lon``."""
    parts = V.coordinate_parts(F.col("map_href"), maps_prefix)
    return (df
            .withColumn("name", F.coalesce(F.col("title"), F.lit("None")))
            .withColumn("name_corrected", F.col("title"))
            .withColumn("description", V.trim_description(F.col("description_raw")))
            .withColumn("coordinates", F.when(F.col("map_href").isNotNull(), V.coordinate_text(parts)))
            .withColumn("lat", F.when(F.col("map_href").isNotNull(), V.to_number(F.get(parts, 0))))
            .withColumn("lon", F.when(F.col("map_href").isNotNull(), V.to_number(F.get(parts, 1)))))


def with_canonical_columns(df: DataFrame) -> DataFrame:
    """Add the 25 labelled listing columns (text) and ``extra`` (unknown labels)."""
    cols = [canonical_value(F.col("attrs"), labels).alias(c) for c, labels in vocab.LABELS]
    return df.select("*", *cols, unknown_labels_map(F.col("attrs")).alias("extra"))


def renamed_attrs() -> F.Column:
    """The record with known labels under their column names; unknown labels as they are."""
    present = F.map_filter(
        F.create_map(*[x for c in vocab.LABELLED_COLUMNS for x in (F.lit(c), F.col(c))]),
        lambda k, v: v.isNotNull())
    names = _labels_array(vocab.LABELLED_COLUMNS)
    extra = F.map_filter(F.col("extra"), lambda k, v: ~F.array_contains(names, k))
    return F.map_concat(extra, present)


def raw_records(ad_pages: DataFrame, maps_prefix: str = DEFAULT_MAPS_PREFIX,
                keep_text: bool = False, every: bool = False) -> DataFrame:
    """One raw record per usable fetch, or per fetch with ``every``: cells, pairs, map, labelled
    columns, page fields."""
    parsed = parsed_fetches(ad_pages, keep_text, every)
    return with_canonical_columns(with_page_fields(parsed, maps_prefix))


def extract_attributes(ad_pages: DataFrame, maps_prefix: str = DEFAULT_MAPS_PREFIX) -> DataFrame:
    raw = raw_records(ad_pages, maps_prefix)
    return raw.select("seq", "url", "crawl_id", "odd",
                      F.when(~F.col("odd"), renamed_attrs()).alias("attrs"),
                      "name", "description", "coordinates")
