"""The source audit against its SQL statement, in one block and in many."""

import duckdb
import pytest

from akinita.llm import divergence


def compare(spark, folder):
    got = sorted(map(tuple, divergence.corpus_source_divergence(spark, str(folder)).collect()))
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet/*.parquet'")
    assert got == sorted(db.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall())
    return got


def write(spark, rows, folder):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term string"
                          ).repartition(3).write.parquet(f"{folder}/documents.parquet")


@pytest.mark.parametrize("groups, terms", [(64, 4096), (2, 3)])
def test_audit_equals_sql(spark, tmp_path, monkeypatch, groups, terms):
    monkeypatch.setattr(divergence, "BLOCK_GROUPS", groups)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", terms)
    words = ["Sea", "sea", "ΣΕΑ", "blue-green", "it's", "été", "a1b", "漢字", "x y", "tide", "reef"]
    rows = [(i, " ".join(words[(i * k) % len(words)] for k in range(1, 2 + i % 9)),
             ["en", "el", None][i % 3], [f"s{i % 7}", None, ""][i % 11 % 3], "x") for i in range(600)]
    rows += [(900, None, "en", "silent", "x"), (901, "", "xx", "alone", "x"), (902, "1 2", "xx", "b", "x")]
    rows += [(903, "sea " * 20_000, "en", "s1", "x")] * 3
    write(spark, rows, tmp_path)
    got = compare(spark, tmp_path)
    assert any(r[:5] == ("xx", "alone", "pair", "b", 0) for r in got)


def test_empty_table(spark, tmp_path):
    write(spark, [], tmp_path)
    assert compare(spark, tmp_path) == []


def test_probabilities_stay_exact(spark):
    """Counts whose product with a billion exceeds 64 bits."""
    n, total, terms = 10**13 + 7, 3 * 10**15 + 1, 12345
    row = spark.range(1).selectExpr(f"{n} AS n", f"{total} AS total", f"{terms}L AS v")
    assert row.select(divergence.probability("n", "total", "v")).first()[0] == (
        1 + 10**9 * (n + 5) // (total + 5 * terms))
