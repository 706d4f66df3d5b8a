"""Column expressions on single values."""

import pytest
from pyspark.sql import functions as F

from akinita.functions import values as V


def _eval(spark, expr_fn, text):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(expr_fn(F.col("t")).alias("v")).first()["v"]


@pytest.mark.parametrize("text,compat,want", [
    ("50", True, 50.0), ("40-60", True, 50.0), ("85,5", True, 855.0), ("85,5", False, 85.5),
    ("85 τ.μ.", True, None), ("-5", True, None), ("10-20-90", True, 15.0), ("40-", True, None),
    ("1.250,5", False, 1250.5), ("", True, None),
])
def test_parse_area(spark, text, compat, want):
    assert _eval(spark, lambda c: V.parse_area(c, compat), text) == want


@pytest.mark.parametrize("text,want", [
    ("10", 10.0), ("1.500", 1500.0), ("5,85", 5.85), ("5d", None), ("1e3", None), ("nan", None),
    (" 5", None), ("+5", None),
])
def test_unit_price_number_grammar(spark, text, want):
    assert _eval(spark, V.parse_unit_price, text) == want


@pytest.mark.parametrize("text,want", [("2", 2), ("+3", 3), ("-1", -1), ("5+", None),
                                       ("1 + WC", None), ("99999999999", None)])
def test_room_counts(spark, text, want):
    assert _eval(spark, V.to_integer, text) == want


def test_price_text_and_negotiable(spark):
    assert _eval(spark, V.price_text, "120.000 Συζητήσιμη") == "120.000"
    assert _eval(spark, V.price_text, "€Συζητήσιμη") == "€Συζητήσιμη"
    assert _eval(spark, V.is_negotiable, "€Συζητήσιμη") is True


def test_coordinates_strip_prefix_characters(spark):
    parts = lambda c: V.coordinate_text(V.coordinate_parts(c, "https://maps.example.net/place/"))
    assert _eval(spark, parts, "https://maps.example.net/place/35.33,25.13") == "['35.33', '25.13']"
    assert _eval(spark, parts, "https://maps.example.net/place/35.33,25.13,9") == "['35.33', '25.13', '9']"


def test_trailing_line_break_is_no_part_of_a_number(spark):
    got = spark.createDataFrame([("500",), ("500\n",), ("500\r",)], "x string").select(
        V.to_number(F.col("x"))).collect()
    assert [r[0] for r in got] == [500.0, None, None]
