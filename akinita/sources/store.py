"""The listings store: the stored table in its text form, its typed view, versions,
snapshots, CSV exchange, the manifest of visits and the run log.

Layout of a store folder; ``N`` is the number of a write, counted from 000001::

    listings/v=N/      complete table after the write, as Parquet or as CSV with a header
    snapshots/v=M/     copy of the table that a write started from
    ledger/N/          URLs that the write adds to the known ones
    manifest/N/        per visit of the write, what it added and the table's size after it
    run_log_text/N/    the run log as text lines, ``dd-MM-yyyy HH:mm : message``
    run_log/N/         audit rows of the write

The run log comes last: its ``_SUCCESS`` file makes all of a write visible at once. What a
stopped write left behind is never read, and the next write takes a new number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from akinita import schema
from akinita.functions import values as V

_TEXT_COLUMNS = ["code", "report_code", "transaction", "type", "location", "stone",
                 "type_of_type", "wc", "heating", "energy_performance_index", "orientation",
                 "view", "other", "upload_date", "visits", "condition", "name", "description",
                 "coordinates"]
# Columns that a run's table has beyond the stored ones when it is written as text.
PAGE_COLUMNS = ["url", "seq", "crawl_id", "upload_day", "attrs"]
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    if not path_exists(spark, path):
        return []
    fs, jpath = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A listings CSV as text columns under their header names. A file without a ``code``
    column or with a broken row fails the job instead of reading as an empty table."""
    raw = (spark.read.options(header=True, multiLine=True, escape='"', mode="FAILFAST",
                              columnPruning=False, ignoreLeadingWhiteSpace=False,
                              ignoreTrailingWhiteSpace=False).csv(path))
    if "code" not in raw.columns:
        raise ValueError(f"not a listings table: {path}")
    return raw


def read_stored_text(spark: SparkSession, path: str, more: Sequence[str] = ()) -> DataFrame:
    """The stored table as its 29 text columns, and those named in ``more``, matched by name,
    plus its file order (``_file``, ``_row``). A missing path is an empty table; anything else
    that cannot be read fails the job."""
    if not path_exists(spark, path):
        empty = spark.createDataFrame([], schema.STORED_TEXT)
        return empty.select("*", *(F.lit(None).cast("string").alias(c) for c in more),
                            F.lit("").alias("_file"), F.lit(0).cast("long").alias("_row"))
    if path.rstrip("/").endswith(".csv"):
        # Multi-line CSV files are read whole, one task per file, so ids follow file order.
        raw = read_csv(spark, path)
        raw = raw.select("*", F.col("_metadata.file_path").alias("_file"),
                         F.monotonically_increasing_id().alias("_row"))
    else:
        raw = spark.read.parquet(path)
        raw = raw.select("*", F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.row_index").alias("_row"))
    present = set(raw.columns)
    cols = [(F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
            for c in [*schema.STORED_COLUMNS, *more]]
    return raw.select(*cols, "_file", "_row")


def _stored_date(c: F.Column) -> F.Column:
    return F.when(c.rlike(_DATE_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def typed_from_text(stored: DataFrame, *more: str) -> DataFrame:
    """Cast the text columns by name to listing types; text that fails to cast is NULL
    in its column and kept under the column name in ``attrs``. Tables that a run wrote as text
    also name each row's page and hold its ``attrs``, which say what had failed. Columns in
    ``more`` are numbers that stay."""
    c = F.col
    quoted = F.regexp_extract_all(c("coordinates"), F.lit(r"'([^']*)'"), 1)
    typed = {
        "area": V.to_number(c("area")), "price": V.to_number(c("price")),
        "price_per_sqm": V.to_number(c("price_per_sqm")), "floor": V.to_number(c("floor")),
        "bedrooms": V.to_integer(c("bedrooms")), "bathrooms": V.to_integer(c("bathrooms")),
        "negotiable": F.when(c("negotiable") == "True", True).when(c("negotiable") == "False", False),
        "available_date": _stored_date(c("available_date")),
        "construction_year": _stored_date(c("construction_year")),
        "renovation_year": _stored_date(c("renovation_year")),
    }
    failed = F.map_filter(
        F.create_map(*[x for k, v in typed.items() for x in (F.lit(k), F.when(v.isNull(), c(k)))]),
        lambda k, v: v.isNotNull())
    exprs = {k: c(k) for k in _TEXT_COLUMNS} | typed | {
        "url": F.lit(None), "seq": F.lit(None), "crawl_id": F.lit(None), "upload_day": F.lit(None),
        "lat": V.to_number(F.get(quoted, 0)), "lon": V.to_number(F.get(quoted, 1)),
        "attrs": failed,
    }
    if set(PAGE_COLUMNS) <= set(stored.columns):
        saved = F.from_json("attrs", "map<string,string>")
        exprs |= {k: F.when(~F.coalesce(F.map_contains_key(saved, k), F.lit(False)), v)
                  for k, v in typed.items()}
        exprs |= {"url": c("url"), "seq": c("seq"), "crawl_id": c("crawl_id"),
                  "upload_day": _stored_date(c("upload_day")), "attrs": F.coalesce(saved, failed)}
    out = [exprs[n].cast(t).alias(n) for n, t in schema.LISTING_TYPES]
    extra = [x for x in ("_file", "_row") if x in stored.columns]
    return stored.select(*out, *(c(x).cast("long").alias(x) for x in more), *extra)


def load_stored_listings(spark: SparkSession, path: str) -> DataFrame:
    """Typed view of the stored table, one row per stored row, repeats kept."""
    return typed_from_text(read_stored_text(spark, path)).drop("_file", "_row")


def plain_number(number: F.Column) -> F.Column:
    """A double as decimal digits without an exponent, which read back as the same double."""
    text = number.cast("string")
    shift = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).cast("int")
    sign = F.regexp_extract(text, "^-?", 0)
    digits = F.regexp_replace(F.regexp_replace(text, "E.*$", ""), "[^0-9]", "")
    whole = F.rpad(digits, F.greatest(shift + 1, F.length(digits)), "0")
    large = F.concat(F.substring(whole, F.lit(1), shift + 1), F.lit("."), F.when(
        F.length(whole) > shift + 1, F.substring(whole, shift + 2, F.length(whole))).otherwise("0"))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -shift - 1), digits)
    return F.when(~text.contains("E"), text).otherwise(
        F.concat(sign, F.when(shift > 0, large).otherwise(small)))


def text_from_typed(listings: DataFrame) -> DataFrame:
    """The text form of typed listings: the 29 stored columns, in which a value that failed to
    convert stands as its original text, and the columns that name the row's page."""
    def number(c):
        return plain_number(F.col(c))

    def day(c):
        return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")

    typed = {k: number(k) for k in ("area", "price", "price_per_sqm", "floor")}
    typed |= {k: F.col(k).cast("string") for k in ("bedrooms", "bathrooms")}
    typed |= {k: day(k) for k in ("available_date", "construction_year", "renovation_year")}
    typed["negotiable"] = F.when(F.col("negotiable"), "True").when(~F.col("negotiable"), "False")
    exprs = {k: F.col(k) for k in _TEXT_COLUMNS} | {
        k: F.coalesce(v, F.try_element_at("attrs", F.lit(k))) for k, v in typed.items()}
    exprs |= {"url": F.col("url"), "seq": F.col("seq").cast("string"),
              "crawl_id": F.col("crawl_id").cast("string"),
              "upload_day": day("upload_day"), "attrs": F.to_json("attrs")}
    more = set(listings.columns) - set(schema.LISTING_COLUMNS)
    return listings.select(*[exprs[c].alias(c) for c in [*schema.STORED_COLUMNS, *PAGE_COLUMNS]], *more)


# --- versions -------------------------------------------------------------------------

def complete_versions(spark: SparkSession, folder: str) -> list[str]:
    """Version folders (``v=NNNNNN``) whose write committed, oldest first."""
    out = []
    for name in list_dirs(spark, folder):
        if name.startswith("v=") and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            out.append(name)
    return out


def next_version(spark: SparkSession, folder: str) -> str:
    names = [n for n in list_dirs(spark, folder) if n.startswith("v=")]
    last = max((int(n[2:8]) for n in names), default=0)
    return f"{folder.rstrip('/')}/v={last + 1:06d}"


def write_version(df: DataFrame, folder: str) -> str:
    """Write ``df`` as the next complete version below ``folder``; returns its path."""
    path = next_version(df.sparkSession, folder)
    df.write.mode("errorifexists").parquet(path)
    return path


def snapshot_listings(spark: SparkSession, src: str, dst_folder: str) -> str | None:
    """Copy the current table, as it is stored, into a new snapshot version.

    Nothing happens when there is no table; an unreadable table fails before anything
    is written. Returns the snapshot path or None."""
    if not path_exists(spark, src):
        return None
    if src.rstrip("/").endswith(".csv"):
        table = read_stored_text(spark, src).drop("_file", "_row")
    else:
        table = spark.read.parquet(src)
    return write_version(table, dst_folder)


def read_typed_version(spark: SparkSession, path: str, *more: str) -> DataFrame:
    """A table version written by a run (typed listing columns), with file order."""
    df = spark.read.parquet(path)
    return df.select(*schema.LISTING_COLUMNS, *more, F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))


def export_listings_csv(listings_text: DataFrame, path: str) -> str:
    """Write the text form as CSV with a header, quoting values that need it and keeping
    leading and trailing blanks. Each task writes its own part file with a header."""
    (listings_text.write.mode("errorifexists")
     .option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported CSV back by header name, all columns as text."""
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    present = set(raw.columns)
    return raw.select(*[(F.col(c) if c in present else F.lit(None).cast("string")).alias(c)
                        for c in schema.STORED_COLUMNS])


# --- run log as text --------------------------------------------------------------------

# Message of each run-log metric in the text log: the count goes in place of {}.
RUN_LOG_MESSAGES = [("new_urls", "new ad links: {}"), ("scraped", "accepted ad pages: {}")]


def run_log_lines(log: DataFrame) -> DataFrame:
    """The run log as text lines, ``dd-MM-yyyy HH:mm : message``, one per metric row."""
    message = F.lit(None).cast("string")
    for metric, text in RUN_LOG_MESSAGES:
        head, tail = text.split("{}")
        message = F.when(F.col("metric") == metric,
                         F.concat(F.lit(head), F.col("value").cast("string"), F.lit(tail))
                         ).otherwise(message)
    stamp = F.date_format(F.col("ts"), "dd-MM-yyyy HH:mm")
    return log.select(F.concat(stamp, F.lit(" : "), message).alias("value"))
