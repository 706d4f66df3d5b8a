"""Validation, typing and translation of raw attribute records into listings.

Two modes share one plan. ``compat=True`` gives the values the stored table was built
with (including its known slips: decimal commas deleted, ads without a stated unit price
rejected, every price repaired when unit x area runs more than 10 above it, upload days
never parsed, the energy rules applied as substrings). ``compat=False`` gives the
evidently intended values. Failed optional conversions are NULL in both modes, with the
original text kept in ``attrs``.

Checks run in a fixed order and the first failing one names the ``reject_reason``:
bad_page, odd_cells, missing_field, bad_price, bad_area, bad_unit_price,
missing_transaction, not_offer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from akinita import schema
from akinita.functions import values as V
from akinita.functions import vocab
from akinita.operators import extract as X

REASONS = ["bad_page", "odd_cells", "missing_field", "bad_price", "bad_area",
           "bad_unit_price", "missing_transaction", "not_offer"]

# Typed columns whose original text is kept in attrs when the conversion fails.
_TYPED_FROM_TEXT = ["floor", "bedrooms", "bathrooms", "available_date", "construction_year",
                    "renovation_year"]


def with_numbers(df: DataFrame, compat: bool = True) -> DataFrame:
    """Add ``negotiable``, ``price_text`` and the parsed ``price_v``, ``area_v``,
    ``unit_v`` (stated, or derived when not stated and not ``compat``)."""
    price_text = V.price_text(F.col("price"))
    df = (df.withColumn("negotiable", V.is_negotiable(F.col("price")))
          .withColumn("price_text", price_text)
          .withColumn("price_v", V.parse_price(F.col("price_text"), compat))
          .withColumn("area_v", V.parse_area(F.col("area"), compat))
          .withColumn("stated", F.col("price_per_sqm").isNotNull()))
    stated_unit = V.parse_unit_price(F.col("price_per_sqm"))
    if compat:
        unit = F.when(F.col("stated"), stated_unit)
    else:
        unit = F.when(F.col("stated"), stated_unit).otherwise(
            V.derived_unit_price(F.col("price_v"), F.col("area_v")))
    return df.withColumn("unit_v", unit)


def reason_column() -> F.Column:
    """First failing check of a parsed, paired record (bad_page is decided earlier)."""
    tx = F.col("transaction")
    return (F.when(F.col("odd"), "odd_cells")
            .when(F.col("price").isNull() | F.col("area").isNull(), "missing_field")
            .when(F.col("price_v").isNull(), "bad_price")
            .when(F.col("area_v").isNull(), "bad_area")
            .when(F.col("unit_v").isNull(), "bad_unit_price")
            .when(tx.isNull(), "missing_transaction")
            .when(tx.isin(*vocab.NOT_OFFERS), "not_offer"))


def repaired_price(compat: bool = True) -> F.Column:
    p, a, u = F.col("price_v"), F.col("area_v"), F.col("unit_v")
    if compat:
        return V.repair_price_compat(p, a, u)
    return V.repair_price_corrected(p, a, u, F.col("transaction"))


def typed_listing_columns(compat: bool = True) -> list:
    """Expressions of every listing column from a record carrying ``with_numbers``."""
    c = F.col
    as_of = V.utc_date(c("fetched_at"))
    translated = {name: V.translate_column(name, c(name), compat) for name, _ in vocab.TRANSLATED}
    stone = c("stone") if compat else V.replace_all(c("stone"), vocab.STONE)
    typed = {
        "floor": V.parse_floor(c("floor")),
        "bedrooms": V.to_integer(c("bedrooms")),
        "bathrooms": V.to_integer(c("bathrooms")),
        "available_date": V.parse_available_date(c("available_date"), compat),
        "construction_year": V.parse_year(c("construction_year")),
        "renovation_year": V.parse_year(c("renovation_year")),
    }
    failed = F.map_filter(
        F.create_map(*[x for k in _TYPED_FROM_TEXT
                       for x in (F.lit(k), F.when(typed[k].isNull(), c(k)))]),
        lambda k, v: v.isNotNull())
    typed_names = F.array(*[F.lit(k) for k in _TYPED_FROM_TEXT])
    extra = F.map_filter(c("extra"), lambda k, v: ~F.array_contains(typed_names, k))
    exprs = {
        "code": c("code"), "url": c("url"), "seq": c("seq"), "crawl_id": c("crawl_id"),
        "report_code": c("report_code"), "location": c("location"),
        "area": c("area_v"), "price": repaired_price(compat), "price_per_sqm": c("unit_v"),
        "negotiable": c("negotiable"), "stone": stone, "wc": c("wc"),
        "other": V.flatten_features(c("other")), "upload_date": c("upload_date"),
        "upload_day": (F.lit(None).cast("date") if compat
                       else V.parse_upload_day(c("upload_date"), as_of)),
        "visits": c("visits"),
        "name": c("name") if compat else c("name_corrected"),
        "description": c("description"), "coordinates": c("coordinates"),
        "lat": c("lat"), "lon": c("lon"),
        "attrs": F.map_concat(extra, failed),
    }
    exprs.update(translated)
    exprs.update(typed)
    return [exprs[n].cast(t).alias(n) for n, t in schema.LISTING_TYPES]


def judged_records(ad_pages: DataFrame, compat: bool = True,
                   maps_prefix: str = X.DEFAULT_MAPS_PREFIX) -> DataFrame:
    """Every usable fetch with ``reject_reason`` (NULL when accepted) and its listing
    columns. Unusable fetches are not included (see :func:`judge`)."""
    return judge_raw(X.raw_records(ad_pages, maps_prefix), compat)


def judge_raw(raw: DataFrame, compat: bool = True, keep=()) -> DataFrame:
    """:func:`judged_records` from already extracted raw records; two modes judged
    from the same raw frame share one parse. ``keep`` names working columns to carry
    along (such as ``price_v``, the parsed price before repair)."""
    reason = reason_column()
    if "usable" in raw.columns:
        reason = F.when(~F.col("usable"), "bad_page").otherwise(reason)
    raw = with_numbers(raw, compat)
    return raw.select(reason.alias("reject_reason"),
                      F.col("attrs").alias("raw_attrs"), *typed_listing_columns(compat),
                      *[F.col(k) for k in keep])


def judge(ad_pages: DataFrame, compat: bool = True,
          maps_prefix: str = X.DEFAULT_MAPS_PREFIX) -> DataFrame:
    """All distinct fetches with ``reject_reason``, ``raw_attrs`` and listing columns; those of a
    bad page say nothing beyond which fetch it was."""
    return judge_raw(X.raw_records(ad_pages, maps_prefix, every=True), compat)


def clean_listings(ad_pages: DataFrame, compat: bool = True,
                   maps_prefix: str = X.DEFAULT_MAPS_PREFIX) -> DataFrame:
    """Accepted pages as typed, translated listing rows, one per distinct ``seq``."""
    judged = judged_records(ad_pages, compat, maps_prefix)
    return judged.where(F.col("reject_reason").isNull()).select(*schema.LISTING_COLUMNS)


def reject_quarantine(ad_pages: DataFrame, compat: bool = True,
                      maps_prefix: str = X.DEFAULT_MAPS_PREFIX) -> DataFrame:
    """Rejected pages with the first failing reason and the raw label-to-value map."""
    return rejected(judge(ad_pages, compat, maps_prefix))


def rejected(judged: DataFrame) -> DataFrame:
    """The rejects among judged fetches."""
    return (judged.where(F.col("reject_reason").isNotNull())
            .select("seq", "url", "crawl_id", "reject_reason",
                    F.when(~F.col("reject_reason").isin("bad_page", "odd_cells"),
                           F.col("raw_attrs")).alias("attrs")))
