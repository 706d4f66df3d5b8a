"""Runs over whole landed tables: the set form of the time-ordered replay against a
visit-by-visit loop, reruns, streams against batch, and the laws between jobs."""

import os

import pytest
from pyspark.sql import functions as F

from akinita import jobs
from akinita.session import table_path
from akinita.sources import landed


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _inputs(spark, folder):
    return (landed.read_crawls(spark, table_path(folder, "crawls")),
            landed.read_index_pages(spark, table_path(folder, "index_pages")),
            landed.read_ad_pages(spark, table_path(folder, "ad_pages")))


def test_ingest_stream_equals_replay(spark, folder):
    a = jobs.ingest_stream(spark, folder).select("code", "seq")
    b = jobs.replay_all_runs(spark, folder).select("code", "seq")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_stream_equals_batch(spark, folder):
    a = jobs.clean_stream(spark, folder).select("seq", "code", "price", "area")
    b = jobs.clean_listings(spark, folder).select("seq", "code", "price", "area")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replay_ledger_and_run_log(spark, folder):
    led = jobs.replay_ledger(spark, folder)
    assert led.count() == led.select("url").distinct().count()
    log = jobs.run_log(spark, folder).collect()
    crawls = landed.read_crawls(spark, table_path(folder, "crawls")).count()
    assert len(log) == 2 * crawls
    added = led.where(F.col("added_by").isNotNull()).count()
    assert sum(r["value"] for r in log if r["metric"] == "new_urls") == added
