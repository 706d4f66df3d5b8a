"""Streams fed in several arrivals, with a restart in between, end where batch ends."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from akinita import jobs, schema
from akinita.session import new_work_dir, table_path
from akinita.sources import landed
from akinita.streaming import discover
from akinita.streaming.clean import run_clean_stream
from tests.helpers import T0, index_html


def _split(src, dst_dir, order_col, parts):
    """Write the rows of one landed table as ``parts`` files in arrival order."""
    table = pq.read_table(src).sort_by(order_col)
    os.makedirs(dst_dir, exist_ok=True)
    n = table.num_rows
    step = (n + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"arrival-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def arrivals(data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="arrivals-")
    staged = {}
    for name, col in (("index_pages", "fetched_at"), ("ad_pages", "seq")):
        staged[name] = _split(table_path(folder, name), os.path.join(root, "all", name), col, 3)
    return folder, root, staged


def _land(root, staged, upto):
    """A landing folder holding the first ``upto`` arrivals of each table."""
    out = {}
    for name, paths in staged.items():
        d = os.path.join(root, f"upto{upto}", name)
        os.makedirs(d, exist_ok=True)
        for p in paths[:upto]:
            target = os.path.join(d, os.path.basename(p))
            if not os.path.exists(target):
                os.link(p, target)
        out[name] = d
    return out


def test_clean_stream_over_arrivals_ignores_replays(spark, arrivals):
    folder, root, staged = arrivals
    landing = _land(root, staged, 3)
    # The same arrival landed a second time under another name: replayed landings.
    again = os.path.join(landing["ad_pages"], "arrival-replay.parquet")
    if not os.path.exists(again):
        os.link(staged["ad_pages"][1], again)
    out = run_clean_stream(spark, landing["ad_pages"], new_work_dir(spark, "clean-arrivals"),
                           files_per_trigger=1)
    a = out["accepted"].select("seq", "code")
    b = jobs.clean_listings(spark, folder).select("seq", "code")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    rejects = out["rejects"].count()
    assert a.count() + rejects == spark.read.parquet(table_path(folder, "ad_pages")).select("seq").distinct().count()


def test_discovery_files_do_not_follow_the_visits(spark):
    """Many visits in one micro-batch; the next one brings an earlier page of an old visit."""
    crawls = spark.createDataFrame([(i, "s", "c", 1, T0 + dt.timedelta(days=i), None) for i in range(300)],
                                   schema.CRAWLS)
    page = lambda i, no, hrefs: (i, no, f"p{i}-{no}", 200, T0 + dt.timedelta(days=i), index_html(hrefs))
    first = spark.createDataFrame([page(i, 2, ["/a", f"/{i}"]) for i in range(300)], schema.INDEX_PAGES)
    late = spark.createDataFrame([page(7, 1, ["/new", "/299"])], schema.INDEX_PAGES)
    work, ledger = new_work_dir(spark, "discover"), spark.createDataFrame([("s/5",)], "url string")
    discover.discover_batch(spark, first, 0, work, crawls)
    files = [f for _, _, names in os.walk(work) for f in names if f.endswith(".parquet")]
    assert len(files) < 200
    for _ in range(2):  # a batch that is run again changes nothing
        discover.discover_batch(spark, late, 1, work, crawls)
    got = {r["url"]: (r["crawl_id"], r["page_no"]) for r in discover.first_sightings(spark, work, ledger).collect()}
    assert got == {**{f"s/{i}": (i, 2) for i in range(299) if i != 5}, "s/a": (0, 2), "s/new": (7, 1),
                   "s/299": (7, 1)}
