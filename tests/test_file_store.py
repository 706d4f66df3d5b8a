"""The store as plain files, earlier states of its table, and runs stopped half way."""

import os

import pytest
from pyspark.sql import functions as F

from akinita import jobs, schema
from akinita.session import table_path
from akinita.sources import landed
from akinita.sources import store as S


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def inputs(spark, folder):
    return (landed.read_crawls(spark, table_path(folder, "crawls")).cache(),
            landed.read_index_pages(spark, table_path(folder, "index_pages")).cache(),
            landed.read_ad_pages(spark, table_path(folder, "ad_pages")).cache())


def rows(table):
    """Rows in an order of their own; empty text counts as missing, as in any CSV."""
    return sorted(repr([None if x == "" else sorted(x.items()) if isinstance(x, dict) else x for x in r])
                  for r in table.select(*schema.LISTING_COLUMNS).collect())


@pytest.mark.parametrize("compat", [True, False])
def test_csv_store_equals_the_typed_one(spark, folder, compat):
    assert rows(jobs.replay_csv_store(spark, folder, compat)) == rows(
        jobs.replay_all_runs(spark, folder, compat))


def test_numbers_without_exponent(spark):
    numbers = [12_500_000.0, 1e7, 1.2345678912e8, 0.1, -2.5e-7, 1e-300, 1.7976931348623157e308, 123.0,
               -9_999_999.5, 5e-324, 0.0]
    frame = spark.createDataFrame([(x,) for x in numbers], "x double")
    for x, text in frame.select("x", S.plain_number(F.col("x"))).collect():
        assert float(text) == x and "E" not in text
    assert frame.where("x = 12500000").select(S.plain_number(F.col("x"))).first()[0] == "12500000.0"
