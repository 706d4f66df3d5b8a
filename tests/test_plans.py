"""Physical plans: filters reach the scan, HTML is read only where it is parsed, and the
hot-key aggregations are partial."""

import os

import pytest

from akinita import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_is_pushed_into_the_ad_page_scan(spark, folder):
    plan = _plan(jobs.clean_listings(spark, folder))
    assert "EqualTo(status,200)" in plan and "IsNotNull(html)" in plan
    assert plan.count("MapInArrow") == 1


def test_fetch_counts_do_not_read_html(spark, folder):
    plan = _plan(jobs.duplicate_fetches(spark, folder))
    assert "html" not in plan
    assert "MapInArrow" not in plan


def test_keep_first_is_a_partial_aggregation(spark, folder):
    plan = _plan(jobs.offer_prices(spark, folder))
    assert "partial_min_by" in plan


def test_run_scoped_job_pushes_the_visit_filter(spark, folder):
    from pyspark.sql import functions as F

    from akinita.sources import landed
    from akinita.session import table_path
    ads = landed.read_ad_pages(spark, table_path(folder, "ad_pages")).where(F.col("crawl_id") == 3)
    assert "EqualTo(crawl_id,3)" in _plan(ads)


def test_rejects_read_the_pages_once(spark, folder):
    plan = _plan(jobs.reject_quarantine(spark, folder))
    assert plan.count("FileScan") == 1 and plan.count("MapInArrow") == 1


def test_both_modes_share_one_projection(spark, folder):
    for job in (jobs.valid_numbers, jobs.repair_price):
        assert "Join" not in _plan(job(spark, folder))
