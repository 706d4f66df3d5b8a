"""Jobs whose result plain SQL can state, compared with that SQL run by DuckDB."""

import math
import os

import duckdb
import pytest

from akinita import jobs

TABLES = ["crawls", "index_pages", "ad_pages", "ledger", "stored_listings"]
PAIRS = [
    (jobs.usable_pages, jobs.USABLE_PAGES_SQL),
    (jobs.duplicate_fetches, jobs.DUPLICATE_FETCHES_SQL),
    (jobs.failed_fetch_retries, jobs.FAILED_FETCH_RETRIES_SQL),
    (jobs.crawl_frontier, jobs.CRAWL_FRONTIER_SQL),
    (jobs.read_ledger, jobs.READ_LEDGER_SQL),
    (jobs.safety_snapshot, jobs.STORED_ROWS_SQL),
    (jobs.export_listings_csv, jobs.STORED_ROWS_SQL),
]


def _norm(rows):
    def key(v):
        return "" if v is None else repr(round(v, 9)) if isinstance(v, float) and math.isfinite(v) else repr(v)
    return sorted(tuple(key(v) for v in r) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(sql).fetchall()
    df = job(spark, folder)
    cols = [d[0] for d in con.execute(sql).description]
    got = [tuple(r) for r in df.select(*cols).collect()]
    assert _norm(got) == _norm(expected)
