"""Keep-first merge of stored and new listings."""

from pyspark.sql import functions as F

from akinita import schema


def _rows(spark, rows):
    """rows: (code, url, seq, price, origin_row)."""
    base = {c: None for c in schema.LISTING_COLUMNS}
    out = []
    for code, url, seq, price in rows:
        r = dict(base, code=code, url=url, seq=seq, price=price)
        out.append(tuple(r[c] for c in schema.LISTING_COLUMNS))
    return spark.createDataFrame(out, schema.LISTING)


def _stored(spark, rows):
    df = _rows(spark, [(c, None, None, p) for c, p in rows])
    return (df.withColumn("_file", F.lit("f"))
            .withColumn("_row", F.monotonically_increasing_id()))


def test_run_log_lines(spark):
    import datetime as dt

    from akinita.sources.store import run_log_lines
    log = spark.createDataFrame(
        [(7, dt.datetime(2026, 6, 3, 9, 5), "new_urls", 12), (7, dt.datetime(2026, 6, 3, 9, 5), "scraped", 10)],
        "run_id bigint, ts timestamp, metric string, value bigint")
    assert sorted(r["value"] for r in run_log_lines(log).collect()) == [
        "03-06-2026 09:05 : accepted ad pages: 10", "03-06-2026 09:05 : new ad links: 12"]
