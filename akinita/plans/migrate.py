"""Bring the legacy stored table to the corrected schema and values.

Earlier runs stored values with known slips. This job re-reads the text form and:

* normalises codes to plain text (``1001.0`` becomes ``1001``) so cross-run duplicates
  collapse, then keeps the first row per code in file order (rows without a code are
  kept apart, by name and description, rather than collapsed into one);
* re-applies the corrected vocabularies to half-translated values (energy classes by
  whole value, building style, remaining Greek category values);
* parses Greek upload dates into ``upload_day`` and Greek available dates;
* undoes powers of ten that the old price repair added: when unit price x area differs
  from the price by a power of ten, the price is scaled back to agree with it;
* divides an area by ten that lost its decimal comma (``58,5`` stored as 585), which the
  whole square metres in the title show, and derives the unit price from it again;
* turns the name ``None``, which stood for a missing title, into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from akinita import schema
from akinita.functions import values as V
from akinita.functions import vocab
from akinita.operators import merge as M


def _scale_back(price, area, unit):
    k = F.round(F.log10(unit * area / price))
    ok = (price > 0) & (area > 0) & (unit > 0) & (F.abs(k) >= 1) & (F.abs(k) <= 3)
    scaled = F.when(k < 0, price / F.pow(F.lit(10.0), -k)).otherwise(price * F.pow(F.lit(10.0), k))
    return F.when(ok, scaled).otherwise(price)


def _lost_comma(area, name):
    """Whether an area is ten times the title's, whose decimals the site leaves out."""
    stated = F.regexp_extract(name, r"([0-9]+)\s*τ\.\s*μ", 1).try_cast("double")
    return F.coalesce((stated > 0) & (F.floor(area / 10) == stated), F.lit(False))


def migrate_stored(stored_typed: DataFrame) -> DataFrame:
    c = F.col
    code = F.regexp_replace(c("code"), r"^([0-9]+)\.0+$", "$1")
    orig = c("attrs")
    available = F.coalesce(c("available_date"),
                           V.parse_available_date(F.try_element_at(orig, F.lit("available_date")), False))
    price = _scale_back(c("price"), c("area"), c("price_per_sqm"))
    inflated = _lost_comma(c("area"), c("name"))
    fixes = {
        "code": code,
        "name": F.when(c("name") != "None", c("name")),
        "price": price,
        "area": F.when(inflated, c("area") / 10).otherwise(c("area")),
        "price_per_sqm": F.when(inflated, price / (c("area") / 10)).otherwise(c("price_per_sqm")),
        "energy_performance_index": V.energy_lookup(
            F.regexp_replace(c("energy_performance_index"), "^E(?=\\p{InGreek})", "Ε")),
        "stone": V.replace_all(c("stone"), vocab.STONE),
        "upload_day": V.parse_upload_day(c("upload_date"), F.lit(None).cast("date")),
        "available_date": available,
    }
    for name, rules in vocab.TRANSLATED:
        if name != "energy_performance_index":
            fixes[name] = V.replace_all(c(name), rules)
    fixed = stored_typed.select(*[(fixes.get(n, c(n))).cast(t).alias(n) for n, t in schema.LISTING_TYPES],
                                "_file", "_row")
    ordered = M.stored_order(fixed)
    key_fallback = F.when(c("code").isNull(), F.concat_ws("\u0001", c("name"), c("description")))
    ordered = ordered.withColumn("url", F.coalesce(c("url"), key_fallback))
    kept = M.dedup_first(ordered, compat=False).drop(*M.ORDER_COLUMNS)
    return kept.withColumn("url", F.lit(None).cast("string"))
