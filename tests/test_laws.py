"""Laws between jobs, checked on the small tables with nulls, repeats and odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from akinita import jobs
from akinita.session import table_path


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _distinct_seqs(spark, folder):
    return spark.read.parquet(table_path(folder, "ad_pages")).select("seq").distinct().count()


@pytest.mark.parametrize("accepted,rejected", [
    (jobs.clean_listings, jobs.reject_quarantine),
    (jobs.clean_listings_corrected, jobs.reject_quarantine_corrected)])
def test_accepted_and_rejected_partition_the_fetches(spark, odd, accepted, rejected):
    a = accepted(spark, odd).select("seq")
    r = rejected(spark, odd).select("seq")
    assert a.join(r, "seq").count() == 0
    assert a.count() + r.count() == _distinct_seqs(spark, odd)
    assert a.count() == a.distinct().count()


def test_rejects_by_reason_adds_up(spark, odd):
    total = jobs.rejects_by_reason(spark, odd).agg(F.sum("pages")).first()[0]
    assert total + jobs.clean_listings(spark, odd).count() == _distinct_seqs(spark, odd)


def test_run_counts_are_ordered(spark, odd):
    rows = jobs.run_counts(spark, odd).collect()
    assert len(rows) == spark.read.parquet(table_path(odd, "crawls")).count()
    assert all(r["accepted"] <= r["fetched"] <= r["new_urls"] for r in rows)


def test_ledger_append_holds_only_unknown_urls(spark, odd):
    appended = jobs.ledger_append(spark, odd)
    known = jobs.read_ledger(spark, odd)
    assert appended.join(known, "url").count() == 0


def _text_rows(df):
    return sorted(tuple("" if v is None else v for v in r) for r in df.collect())


def test_csv_round_trip_and_snapshot_keep_every_row(spark, odd):
    stored = spark.read.parquet(table_path(odd, "stored_listings"))
    cols = stored.columns
    want = _text_rows(stored)
    assert _text_rows(jobs.export_listings_csv(spark, odd).select(*cols)) == want
    assert _text_rows(jobs.safety_snapshot(spark, odd).select(*cols)) == want


def test_keep_first_keeps_one_row_per_code(spark, odd):
    d = jobs.dedup_first(spark, odd)
    assert d.count() == d.select("code").distinct().count()
    appended = jobs.append_listings(spark, odd)
    assert appended.count() == (spark.read.parquet(table_path(odd, "stored_listings")).count()
                                + jobs.clean_listings(spark, odd).count())


def test_offer_prices_one_row_per_code(spark, odd):
    o = jobs.offer_prices(spark, odd)
    assert o.count() == o.select("code").distinct().count()
    assert {r[0] for r in o.select("transaction").distinct().collect()} <= {"Rent", "Sale"}


def test_compat_differences_cover_both_modes(spark, odd):
    diff = jobs.compat_differences(spark, odd)
    either = (jobs.clean_listings(spark, odd).select("seq")
              .union(jobs.clean_listings_corrected(spark, odd).select("seq")).distinct())
    assert diff.count() == either.count()


@pytest.mark.parametrize("name", [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                                  and getattr(jobs, n).__module__ == jobs.__name__])
def test_every_job_runs_on_odd_rows(spark, odd, name):
    getattr(jobs, name)(spark, odd).count()


def test_listing_history_matches_a_direct_count(spark, odd):
    got = {r["code"]: r for r in jobs.listing_history(spark, odd).collect()}
    rows = jobs.clean_listings_corrected(spark, odd).where(F.col("code").isNotNull()).collect()
    fetched = {r["seq"]: r["fetched_at"] for r in
               spark.read.parquet(table_path(odd, "ad_pages")).select("seq", "fetched_at").collect()}
    by_code = {}
    for r in rows:
        by_code.setdefault(r["code"], []).append(r)
    assert set(got) == set(by_code)
    for code, rs in by_code.items():
        rs.sort(key=lambda r: r["seq"])
        g = got[code]
        assert g["pages"] == len(rs)
        assert g["urls"] == len({r["url"] for r in rs})
        assert g["first_price"] == rs[0]["price"] and g["last_price"] == rs[-1]["price"]
        assert g["first_seen"] == min(fetched[r["seq"]] for r in rs)


def test_unit_price_by_location_matches_a_direct_count(spark, odd):
    got = {(r["location"], r["type"], r["transaction"]): r
           for r in jobs.unit_price_by_location(spark, odd).collect()}
    rows = sorted(jobs.clean_listings_corrected(spark, odd).collect(), key=lambda r: r["seq"])
    first = {}
    for r in rows:
        key = r["code"] if r["code"] is not None else ("url", r["url"])
        first.setdefault(key, r)
    groups = {}
    for r in first.values():
        if r["price_per_sqm"] is not None:
            groups.setdefault((r["location"], r["type"], r["transaction"]), []).append(r["price_per_sqm"])
    assert set(got) == set(groups)
    for k, vals in groups.items():
        vals.sort()
        g = got[k]
        assert g["listings"] == len(vals)
        assert g["lowest"] == vals[0] and g["highest"] == vals[-1]
        assert g["median"] == vals[(len(vals) - 1) // 2]
