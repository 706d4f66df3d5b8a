"""Schemas of the landed tables and of the listings table."""

from pyspark.sql import types as T

CRAWLS = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("pref", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
])

INDEX_PAGES = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

AD_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

LEDGER = T.StructType([T.StructField("url", T.StringType())])

# The 29 columns of the stored listings table, in its text form.
STORED_COLUMNS = [
    "code", "report_code", "transaction", "type", "location", "area", "price", "price_per_sqm",
    "stone", "type_of_type", "floor", "bedrooms", "bathrooms", "wc", "heating",
    "energy_performance_index", "orientation", "view", "other", "upload_date", "available_date",
    "visits", "condition", "construction_year", "renovation_year", "name", "description",
    "coordinates", "negotiable",
]
STORED_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in STORED_COLUMNS])

# Typed listings table: the listing columns plus where each row came from.
LISTING_TYPES = [
    ("code", T.StringType()), ("url", T.StringType()), ("seq", T.LongType()),
    ("crawl_id", T.LongType()), ("report_code", T.StringType()), ("transaction", T.StringType()),
    ("type", T.StringType()), ("location", T.StringType()), ("area", T.DoubleType()),
    ("price", T.DoubleType()), ("price_per_sqm", T.DoubleType()), ("negotiable", T.BooleanType()),
    ("stone", T.StringType()), ("type_of_type", T.StringType()), ("floor", T.DoubleType()),
    ("bedrooms", T.IntegerType()), ("bathrooms", T.IntegerType()), ("wc", T.StringType()),
    ("heating", T.StringType()), ("energy_performance_index", T.StringType()),
    ("orientation", T.StringType()), ("view", T.StringType()), ("other", T.StringType()),
    ("upload_date", T.StringType()), ("upload_day", T.DateType()), ("available_date", T.DateType()),
    ("visits", T.StringType()), ("condition", T.StringType()), ("construction_year", T.DateType()),
    ("renovation_year", T.DateType()), ("name", T.StringType()), ("description", T.StringType()),
    ("coordinates", T.StringType()), ("lat", T.DoubleType()), ("lon", T.DoubleType()),
    ("attrs", T.MapType(T.StringType(), T.StringType())),
]
LISTING_COLUMNS = [n for n, _ in LISTING_TYPES]
LISTING = T.StructType([T.StructField(n, t) for n, t in LISTING_TYPES])

# Columns compared between cleaning modes (everything but the raw map).
COMPARED_COLUMNS = [c for c in LISTING_COLUMNS if c != "attrs"]
