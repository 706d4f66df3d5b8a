"""Field cases: floors, rooms, years, dates, translations, title and coordinates."""

import datetime as dt

import pytest

from akinita.operators import clean as C
from tests.helpers import BASE_TABLE, ad_html, ad_pages_df

D = dt.date
FIELDS = [
    # (label, text, column, compat value, corrected value)
    ("Όροφος:", "Ημιώροφος", "floor", 0.5, 0.5),
    ("Όροφος:", "Υπόγειο", "floor", -1.0, -1.0),
    ("Όροφος:", "3ος", "floor", 3.0, 3.0),
    ("Όροφος:", "7ος+", "floor", None, None),
    ("Υπνοδωμάτια:", "2", "bedrooms", 2, 2),
    ("Υπνοδωμάτια:", "5+", "bedrooms", None, None),
    ("Έτος κατασκευής:", "έτος 1998", "construction_year", D(1998, 1, 1), D(1998, 1, 1)),
    ("Έτος κατασκευής:", "1990-1995", "construction_year", None, None),
    ("Έτος κατασκευής:", "98", "construction_year", None, None),
    ("Διαθέσιμο από:", "5/Mar/2023", "available_date", D(2023, 3, 5), D(2023, 3, 5)),
    ("Διαθέσιμο από:", "Mar/2023", "available_date", D(2023, 3, 1), D(2023, 3, 1)),
    ("Διαθέσιμο από:", "2023", "available_date", D(2023, 1, 1), D(2023, 1, 1)),
    ("Διαθέσιμο από:", "Μαρ/2023", "available_date", None, D(2023, 3, 1)),
    ("Διαθέσιμο από:", "Άμεσα", "available_date", None, None),
    ("Δημοσιεύτηκε:", "Δευτέρα, 6 Μαρ 2023", "upload_day", None, D(2023, 3, 6)),
    ("Δημοσιεύτηκε:", "σήμερα", "upload_day", None, "as_of"),
    ("Δημοσιεύτηκε:", "χθες", "upload_day", None, None),
    ("Θέα:", "Θέα θάλασσα, Θέα βουνό", "view", "Sea, Mountain", "Sea, Mountain"),
    ("Δείκτης ενεργειακής απόδοσης:", "Γ+", "energy_performance_index", "C+", "C+"),
    ("Δείκτης ενεργειακής απόδοσης:", "Ζ", "energy_performance_index", "Ζ", "F"),
    ("Δείκτης ενεργειακής απόδοσης:", "Εξαιρείται", "energy_performance_index",
     "Eξαιρείται", "Excluded"),
    ("Τύπος Ακινήτου:", "Πετρόκτιστο", "stone", "Πετρόκτιστο", "Stone Built"),
    ("Άλλα Χαρακτηριστικά:", "Αποθήκη\nΤζάκι", "other", "Αποθήκη, Τζάκι", "Αποθήκη, Τζάκι"),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    pages = [(i + 1, ad_html(BASE_TABLE, lists=[[(label, text)]]))
             for i, (label, text, _, _, _) in enumerate(FIELDS)]
    pages.append((100, ad_html(BASE_TABLE, title=None)))
    pages.append((101, ad_html(BASE_TABLE + [("Εμβαδόν", "50"), ("Εμβαδό (τ.μ.):", "48")])))
    df = ad_pages_df(spark, pages)
    return {compat: {r["seq"]: r for r in C.clean_listings(df, compat).collect()}
            for compat in (True, False)}


@pytest.mark.parametrize("i", range(len(FIELDS)))
@pytest.mark.parametrize("compat", [True, False])
def test_field(cleaned, i, compat):
    _, text, column, want_compat, want_corrected = FIELDS[i]
    want = want_compat if compat else want_corrected
    row = cleaned[compat][i + 1]
    if want == "as_of":
        want = (dt.datetime(2026, 6, 1, 12, 0, 0) + dt.timedelta(seconds=i + 1)).date()
    assert row[column] == want


def test_failed_conversion_keeps_original_in_attrs(cleaned):
    row = cleaned[True][4]
    assert row["floor"] is None and row["attrs"]["floor"] == "7ος+"


def test_title_missing(cleaned):
    assert cleaned[True][100]["name"] == "None"
    assert cleaned[False][100]["name"] is None


def test_area_alias_precedence(cleaned):
    assert cleaned[True][101]["area"] == 48.0
