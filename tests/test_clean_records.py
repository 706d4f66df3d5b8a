"""Record cases: price, area and unit price in both cleaning modes, and reject reasons."""

import pytest

from akinita.operators import clean as C
from tests.helpers import BASE_TABLE, ad_html, ad_pages_df, with_changes

SALE = {"Τύπος": "Πώληση"}
CASES = [
    # (changes, drop, compat result, corrected result); result = (price, area, unit) or reason
    (dict(SALE, **{"Τιμή": "120.000 Συζητήσιμη", "Εμβαδόν": "80", "Τιμή / τ.μ.": "1.500"}), (),
     (120000.0, 80.0, 1500.0), (120000.0, 80.0, 1500.0)),
    ({"Εμβαδόν": "40-60"}, (), (500.0, 50.0, 10.0), (500.0, 50.0, 10.0)),
    ({}, ("Τιμή / τ.μ.",), "bad_unit_price", (500.0, 50.0, 10.0)),
    ({"Εμβαδόν": "85,5", "Τιμή / τ.μ.": "5,85"}, (), (5000.0, 855.0, 5.85), (500.0, 85.5, 5.85)),
    (dict(SALE, **{"Τιμή": "250", "Εμβαδόν": "100", "Τιμή / τ.μ.": "2.500"}), (),
     (2500.0, 100.0, 2500.0), (250000.0, 100.0, 2500.0)),
    (dict(SALE, **{"Τιμή": "100.000", "Εμβαδόν": "60", "Τιμή / τ.μ.": "1.667"}), (),
     (1000000.0, 60.0, 1667.0), (100000.0, 60.0, 1667.0)),
    ({"Τιμή": "490"}, (), (490.0, 50.0, 10.0), (490.0, 50.0, 10.0)),
    ({"Τιμή": "489"}, (), (4890.0, 50.0, 10.0), (489.0, 50.0, 10.0)),
    ({"Τιμή": "500 € Συζητήσιμη"}, (), "bad_price", "bad_price"),
    ({"Εμβαδόν": "85 τ.μ."}, (), "bad_area", "bad_area"),
    ({"Εμβαδόν": "-5"}, (), "bad_area", "bad_area"),
    ({}, ("Τιμή",), "missing_field", "missing_field"),
    ({}, ("Εμβαδόν",), "missing_field", "missing_field"),
    ({"Τύπος": "Ανταλλαγή"}, (), "not_offer", "not_offer"),
    ({}, ("Τύπος",), "missing_transaction", "missing_transaction"),
    ({"Εμβαδόν": "0"}, ("Τιμή / τ.μ.",), "bad_unit_price", "bad_unit_price"),
]


@pytest.fixture(scope="module")
def judged(spark):
    pages = [(i + 1, ad_html(with_changes(drop=drop, **changes)))
             for i, (changes, drop, _, _) in enumerate(CASES)]
    pages.append((100, ad_html(BASE_TABLE, extra_cells=["x"])))
    pages.append((101, None, 404))
    pages.append((102, None, 200))
    df = ad_pages_df(spark, pages)
    out = {}
    for compat in (True, False):
        rows = C.judge(df, compat).collect()
        out[compat] = {r["seq"]: r for r in rows}
    return out


@pytest.mark.parametrize("i", range(len(CASES)))
@pytest.mark.parametrize("compat", [True, False])
def test_record_case(judged, i, compat):
    expected = CASES[i][2] if compat else CASES[i][3]
    row = judged[compat][i + 1]
    if isinstance(expected, str):
        assert row["reject_reason"] == expected
    else:
        assert row["reject_reason"] is None
        assert (row["price"], row["area"], row["price_per_sqm"]) == pytest.approx(expected)


def test_negotiable_flag(judged):
    assert judged[True][1]["negotiable"] is True
    assert judged[True][2]["negotiable"] is False


def test_odd_cells_and_bad_pages(judged):
    for compat in (True, False):
        assert judged[compat][100]["reject_reason"] == "odd_cells"
        assert judged[compat][101]["reject_reason"] == "bad_page"
        assert judged[compat][102]["reject_reason"] == "bad_page"


def test_base_ad_record(judged):
    r = judged[True][2 - 1]
    base = judged[True][7]
    assert base["code"] == "1001" and base["transaction"] == "Rent"
    assert base["name"] == "Δυάρι 50 τ.μ." and base["description"] == "Φωτεινό"
    assert base["coordinates"] == "['35.33', '25.13']"
    assert (base["lat"], base["lon"]) == (35.33, 25.13)
    assert r["transaction"] == "Sale"
