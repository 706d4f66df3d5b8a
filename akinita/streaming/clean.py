"""Clean ad pages continuously as they land.

Each landing is cleaned on its own, exactly as the batch cleaning does. Replayed
landings (same ``seq``) are dropped by streaming deduplication, whose state is kept in
the checkpoint, so a replay arriving in a later micro-batch or after a restart yields no
second row. Pages are parsed before that, so no HTML is shuffled. No watermark applies: a late
landing is cleaned like any other.

Each micro-batch is parsed once and written to two tables, accepted listings and
rejects, in folders named by the batch id: re-running a batch after a failure replaces
its folders, so commits are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from akinita import schema
from akinita.operators import clean as C
from akinita.streaming.source import read_stream


def write_batch(judged: DataFrame, batch_id: int, out: str) -> None:
    judged = judged.persist()
    try:
        (judged.where(F.col("reject_reason").isNull()).select(*schema.LISTING_COLUMNS)
         .write.mode("overwrite").parquet(f"{out}/accepted/batch={batch_id}"))
        (C.rejected(judged).write.mode("overwrite").parquet(f"{out}/rejects/batch={batch_id}"))
    finally:
        judged.unpersist()


def start_clean_stream(spark: SparkSession, ad_pages_path: str, work: str, compat: bool = True,
                       files_per_trigger: int | None = None):
    pages = read_stream(spark, ad_pages_path, schema.AD_PAGES, files_per_trigger)
    return (C.judge(pages, compat).writeStream
            .foreachBatch(lambda df, bid: write_batch(df, bid, work))
            .option("checkpointLocation", f"{work}/checkpoint")
            .trigger(availableNow=True)
            .start())


def run_clean_stream(spark: SparkSession, ad_pages_path: str, work: str, compat: bool = True,
                     files_per_trigger: int | None = None) -> dict:
    """Run until the landed input is consumed; return the accepted and rejected tables."""
    start_clean_stream(spark, ad_pages_path, work, compat, files_per_trigger).awaitTermination()
    accepted = spark.read.schema(schema.LISTING).parquet(f"{work}/accepted")
    rejects = spark.read.parquet(f"{work}/rejects").drop("batch")
    return {"accepted": accepted.select(*schema.LISTING_COLUMNS), "rejects": rejects}
