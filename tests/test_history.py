"""Analyses of ads over time against direct counts in Python over the same accepted pages."""

import math
import os
from collections import Counter, defaultdict
from itertools import groupby
from statistics import median

import pytest
from pyspark.sql import functions as F

from akinita import jobs, schema
from akinita.operators import discover as D
from akinita.operators import history as H
from akinita.session import new_work_dir, table_path
from akinita.sources import landed
from tests import helpers


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def ads(spark, folder):
    return landed.read_ad_pages(spark, table_path(folder, "ad_pages"))


@pytest.fixture(scope="module")
def accepted(spark, folder, ads):
    """Accepted pages with their fetch time, ordered by it."""
    times = dict(ads.select("seq", "fetched_at").collect())
    rows = [r.asDict() | {"fetched_at": times[r["seq"]]}
            for r in jobs.clean_listings_corrected(spark, folder).collect()]
    return sorted(rows, key=lambda r: (r["fetched_at"], r["seq"]))


def plain_versions(pages):
    ads = defaultdict(list)
    for r in pages:
        ads[r["code"] if r["code"] is not None else r["url"]].append(r)
    out = []
    for ad, own in ads.items():
        runs = [list(g) for _, g in groupby(own, lambda r: [r[c] for c in H.STATE_COLUMNS])]
        ends = [run[0]["fetched_at"] for run in runs[1:]] + [None]
        out += [(ad, i + 1, run[0]["fetched_at"], end, len(run), run[0]["seq"])
                for i, (run, end) in enumerate(zip(runs, ends))]
    return sorted(out, key=repr)


@pytest.mark.parametrize("seconds", [10, 86_400, 20 * 86_400])
def test_versions(spark, ads, accepted, seconds):
    got = H.listing_versions(ads, new_work_dir(spark, "test-versions"), seconds)
    rows = got.select("ad", "version", "valid_from", "valid_to", "pages", "seq").collect()
    assert sorted(map(tuple, rows), key=repr) == plain_versions(accepted)


def test_states_that_return_and_run_across_slices(spark):
    """One made-up ad: the same price over several slices, a change, and the first state again."""
    prices = [500, 500, 500, 500, 650, 650, 500, 500, 700]
    pages = helpers.ad_pages_df(spark, [
        (i, helpers.ad_html(helpers.with_changes(**{"Τιμή": f"{price} €"}))) for i, price in enumerate(prices)])
    for seconds in (1, 2, 3, 100):
        got = H.listing_versions(pages, new_work_dir(spark, "test-states"), seconds).orderBy("version")
        rows = got.select("version", "pages", "seq", "price").collect()
        assert list(map(tuple, rows)) == [(1, 4, 0, 500), (2, 2, 4, 650), (3, 2, 6, 500), (4, 1, 8, 700)]


def test_lifetimes(spark, folder, accepted):
    index = landed.read_index_pages(spark, table_path(folder, "index_pages"))
    crawls = landed.read_crawls(spark, table_path(folder, "crawls"))
    times = {}
    for r in index.where("status = 200").select("crawl_id", "page_no", "fetched_at").collect():
        key = r["crawl_id"], r["page_no"]
        times[key] = min(times.get(key, r["fetched_at"]), r["fetched_at"])
    seen = defaultdict(set)
    for r in D.kept_links(index, crawls).collect():
        seen[r["url"]].add(times[r["crawl_id"], r["page_no"]])
    sightings, prices = defaultdict(set), defaultdict(set)
    for r in accepted:
        if r["code"] is not None:
            sightings[r["code"]] |= seen[r["url"]]
            prices[r["code"]].add(r["price"])
    want = sorted((code, min(s), max(s), (max(s).date() - min(s).date()).days,
                   max(prices[code]) - min(prices[code]) > 0.005) for code, s in sightings.items() if s)
    assert sorted(map(tuple, jobs.listing_lifetimes(spark, folder).collect())) == want


def test_coverage(spark, folder, accepted):
    visits = {r["seq"]: r for r in accepted}
    stated, failed, pages = Counter(), Counter(), Counter(r["crawl_id"] for r in accepted)
    raw = {r["seq"]: r.asDict() for r in jobs.canonical_columns(spark, folder).collect()}
    for job in (jobs.extract_description, jobs.extract_coordinates):
        for r in job(spark, folder).collect():
            if r["seq"] in raw:
                raw[r["seq"]] |= r.asDict()
    for seq, row in visits.items():
        text = raw[seq] | {"name": row["name"]}
        for column in H.COVERED_COLUMNS:
            if text[column] is not None:
                stated[row["crawl_id"], column] += 1
                failed[row["crawl_id"], column] += any(
                    row[value] is None for value in H.CONVERTED.get(column, []))
    want = sorted((visit, c, n, stated[visit, c], failed[visit, c])
                  for visit, n in pages.items() for c in H.COVERED_COLUMNS)
    assert sorted(map(tuple, jobs.column_coverage(spark, folder).collect())) == want
    assert len(H.COVERED_COLUMNS) == 28 and sum(failed.values())


def test_estimates(spark, data_dir):
    rows = jobs.price_estimates(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert len({r["seq"] for r in rows}) == len(rows) >= 1000
    assert all(r["estimate"] > 0 for r in rows)
    usual = defaultdict(list)
    priced = [r for r in rows if r["price"]]
    for r in priced:
        usual[r["transaction"]].append(r["price"])
    usual = {k: median(v) for k, v in usual.items()}
    error = median(abs(math.log(r["estimate"] / r["price"])) for r in priced)
    assert error < 0.75 * median(abs(math.log(usual[r["transaction"]] / r["price"])) for r in priced)


def test_estimates_ignore_the_ads_own_price(spark):
    from akinita.operators.estimates import price_estimates
    ads = [(i, str(i), "Rent" if i % 3 else None, ["a", "b", None][i % 3], "here", None,
            [50.0, 80.0, 0.0, None][i % 4], float(300 + 7 * i)) for i in range(40)]
    columns = "seq long, code string, transaction string, type string, location string, " \
              "condition string, area double, price double"

    def estimates(rows):
        return {r["seq"]: r["estimate"] for r in price_estimates(spark.createDataFrame(rows, columns)).collect()}

    before = estimates(ads)
    for i in (0, 1, 2, 3):
        after = estimates([a if a[0] != i else (*a[:-1], a[-1] * 100) for a in ads])
        assert after[i] == pytest.approx(before[i], rel=1e-9)
    assert estimates(ads[:1]) == {0: pytest.approx(50.0)}
    assert estimates([]) == {}


def test_landed_pages(spark, folder, ads):
    got = jobs.read_landed_pages(spark, folder)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
    rows = {r["seq"]: r for r in got.collect()}
    want = {r["seq"]: r for r in ads.collect()}
    assert got.count() == len(rows) == len(want) < ads.count()
    assert all(tuple(rows[s][c] for c in schema.AD_PAGES.fieldNames()) == tuple(want[s]) for s in want)
    assert all(r["usable"] == (r["status"] == 200 and r["html"] is not None) for r in rows.values())
    assert ads.where(F.col("status") == 200).count()
