"""Bringing legacy stored rows (made up for the test) to corrected values."""

from pyspark.sql import functions as F

from akinita import schema
from akinita.plans.migrate import migrate_stored
from akinita.sources.store import typed_from_text


def _stored(spark, rows):
    base = dict.fromkeys(schema.STORED_COLUMNS)
    out = [tuple(dict(base, **r)[c] for c in schema.STORED_COLUMNS) for r in rows]
    df = spark.createDataFrame(out, schema.STORED_TEXT)
    return typed_from_text(df.withColumn("_file", F.lit("f"))
                           .withColumn("_row", F.monotonically_increasing_id()))


def test_legacy_values_are_repaired(spark):
    rows = [
        dict(code="1001", price="500.0", area="50.0", price_per_sqm="10.0", negotiable="False",
             energy_performance_index="Eξαιρείται", type_of_type="Ρετιρέ", stone="Πετρόκτιστο",
             upload_date="Δευτέρα, 6 Μαρ 2023"),
        dict(code="1001.0", price="550.0", area="50.0", price_per_sqm="11.0", negotiable="False"),
        dict(code="2002", price="4890.0", area="50.0", price_per_sqm="10.0", negotiable="True",
             available_date="Μαρ/2023"),
    ]
    got = {r["code"]: r for r in migrate_stored(_stored(spark, rows)).collect()}
    assert set(got) == {"1001", "2002"}
    a, b = got["1001"], got["2002"]
    assert a["price"] == 500.0
    assert a["energy_performance_index"] == "Excluded"
    assert a["type_of_type"] == "Penthouse" and a["stone"] == "Stone Built"
    assert str(a["upload_day"]) == "2023-03-06"
    assert b["price"] == 489.0
    assert str(b["available_date"]) == "2023-03-01"


def test_lost_decimal_comma_and_missing_title(spark):
    rows = [
        dict(code="1", name="Δυάρι 58 τ.μ.", area="585.0", price="68000.0", price_per_sqm="116.0"),
        dict(code="2", name="Δυάρι 58 τ.μ.", area="58.0", price="68000.0", price_per_sqm="1172.0"),
        dict(code="3", name="None", area="585.0", price="68000.0", price_per_sqm="116.0"),
    ]
    got = {r["code"]: r for r in migrate_stored(_stored(spark, rows)).collect()}
    assert (got["1"]["area"], got["1"]["price"]) == (58.5, 68000.0)
    assert round(got["1"]["price_per_sqm"], 2) == 1162.39
    assert (got["2"]["area"], got["2"]["price_per_sqm"]) == (58.0, 1172.0)
    assert (got["3"]["name"], got["3"]["area"]) == (None, 585.0)
