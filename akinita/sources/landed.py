"""Scans of landed crawl data: visits, listing pages and ad pages.

Pages are read with their declared schema (never inferred), so a drifted file fails the
scan instead of silently changing types. Parquet scans prune columns and push filters,
so callers select only what they need before anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from akinita import schema
from akinita.session import materialize


def read_crawls(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema.CRAWLS).parquet(path)


def read_index_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema.INDEX_PAGES).parquet(path)


def read_ad_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema.AD_PAGES).parquet(path)


def usable(status_col="status", html_col="html"):
    """A fetch the cleaning can read: status exactly 200 with a body."""
    return (F.col(status_col) == 200) & F.col(html_col).isNotNull()


def read_landed_pages(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Landed ad pages, replays dropped, with a ``usable`` flag per fetch.

    Only file and row numbers are grouped by ``seq`` to find surplus copies. These few are
    written to ``folder`` first, so that Spark knows their size and need not shuffle the pages
    to leave them out."""
    pages = read_ad_pages(spark, path).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    place = F.struct("_file", "_row")
    copied = (pages.groupBy("seq").agg(F.min(place).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("seq", "first"))
    surplus = materialize(pages.select("seq", "_file", "_row").join(copied, "seq")
                          .where(place != F.col("first")).select("_file", "_row"), folder)
    return pages.join(surplus, ["_file", "_row"], "left_anti").select(
        "seq", "url", "crawl_id", "status", "fetched_at", "html", usable().alias("usable"))
