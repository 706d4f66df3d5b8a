"""Each corpus operator against a plain version or known cases, on small made-up rows that
include nulls, empty texts, repeated rows and columns named like the outputs."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from akinita.llm import (bpe, components, leaks, private_data, quality, simhash,
                         token_files, toxicity, vectors, warc)
from akinita.session import new_work_dir

WORDS = "stone river green walking under seven lamps quietly before winter came home again".split()


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


def table(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def odd_texts():
    return [None, "", "  ", "one", prose(1, 60), prose(1, 60), prose(2, 4000), "a" * 3000,
            "ΑΣ ΣΑ. İ é ﬁ it's <|endoftext|>x ''s 12³ 漢字 🎉", "\x1c\x85 a　b\n\n"]


def test_token_ids_equal_the_library(spark, odd_texts):
    from tokenizers import Tokenizer
    library = Tokenizer.from_str(bpe.read_tokenizer())
    docs = table(spark, odd_texts)
    rows = {r["doc_id"]: r for r in bpe.encode_and_decode(docs, bpe.read_tokenizer()).collect()}
    path = new_work_dir(spark, "tokens")
    token_files.write_tokens(docs, bpe.read_tokenizer(), path)
    stored = {r["doc_id"]: r for r in token_files.token_positions(spark, path).collect()}
    start = 0
    for i, text in enumerate(odd_texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["ids"] == ids
        assert rows[i]["decoded"] == library.decode(ids, skip_special_tokens=False)
        ids.append(token_files.END_ID)
        assert tuple(stored[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    assert [r["doc_id"] for r in token_files.read_tokens(spark, path, [3]).collect()] == [3]


def test_letters_that_become_letter_and_mark():
    """Punctuation after them joins the mark, so it must not be encoded on its own."""
    import pyarrow as pa
    from tokenizers import Tokenizer
    spec = bpe.read_tokenizer()
    library, own = Tokenizer.from_str(spec), token_files.LibraryEncoder(spec)
    texts = ["TARİHİ, x", "\u0958, \u0958", "é, É. Éa!", "(word) WORD, word", "''s, a-b.", "İ", "!!"]
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert own.encode(pa.array(texts)).to_pylist() == want
    assert own.encode(pa.array(texts)).to_pylist() == want  # now from memory


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 80), (80, 80),
                                  (None, 1)], "a long, b long")
    found = dict(map(tuple, components.connected_components(links).collect()))
    assert found == {**{i: 1 for i in range(2, 41)}, 90: 80}


def test_simhash_groups(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF_ROWS", 20)
    texts = odd_texts + [prose(i, 30) for i in range(150)] + [prose(3, 30) + " end"]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(table(spark, texts), 3, 14).collect()}
    prints = [simhash.simhash(t or "", 3) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 14)
                 for p in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == label
    assert prints[0] == prints[1] == 0


def test_leaks(spark):
    item, other = prose(11, 30), prose(12, 30)
    changed = item.replace(item.split()[29], "other")
    docs = table(spark, [f"{prose(1, 3000)} {item.upper()}, {prose(2, 50)}", changed, other, None, ""])
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (None, other)],
                                  "item_id long, text string")
    kept = leaks.decontaminate(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4]


def test_quality_orders_grades(spark):
    texts = [prose(i, 40).upper().replace(" ", "!! ") if i % 3 == 0 else
             prose(i, 40).replace(" ", " | ") if i % 3 == 1 else prose(i, 40) for i in range(240)]
    docs = table(spark, texts + [None, ""])
    ratings = docs.where("doc_id < 180").select("doc_id", (F.col("doc_id") % 3).alias("grade"))
    model = quality.train_quality(docs, ratings)
    assert (np.diff(model.thresholds) > 0).all()
    rows = quality.score_quality(docs, model, wanted_grade=2).where("doc_id >= 180").collect()
    held = [r for r in rows if r["doc_id"] < 240]
    assert all(r["accepted"] == (r["doc_id"] % 3 == 2) for r in held)
    assert len(rows) == 62 and all(0 <= r["expected_grade"] <= 2 for r in rows)


def test_toxicity_on_held_out_texts(spark):
    texts = [prose(i, 40) + (" nastyword" if i % 5 == 0 else "") for i in range(600)]
    docs = table(spark, texts + [None, ""])
    toxic = docs.where("doc_id < 400 and doc_id % 5 = 0")
    model = toxicity.train_toxicity(docs.where("doc_id < 400"), toxic, prior=0.2)
    rows = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    right = [(r["s"] >= 0.3) == (r["doc_id"] % 5 == 0) for r in rows if 400 <= r["doc_id"] < 600]
    assert sum(right) >= 190


def test_private_data(spark):
    # Made-up addresses and numbers.
    text = "mail ann.b@mail.example.org, call +1 (017) 555-7713 or 10.0.0.300 10.1.2.3 4111 1111 1111 1111"
    found = [(k, text[a:b]) for k, a, b in private_data.pattern_spans(text)]
    assert found == [("email", "ann.b@mail.example.org"), ("ip", "10.1.2.3"),
                     ("phone", "+1 (017) 555-7713")]
    secret = "token = \"%s\" and more words"  # made up for the test
    texts = [secret % f"{random.Random(i).getrandbits(160):040x}" for i in range(60)]
    model = private_data.fit_spans(texts + [text] * 20 + ["version 3 of 12 parts"] * 40)
    upper = (secret % "93ab17cd93ab17cd93ab17cd93ab17cd").replace("=", "is")
    assert [(k, upper[a:b]) for k, a, b, _ in model.spans(upper)] == [
        ("secret", "93ab17cd93ab17cd93ab17cd93ab17cd")]
    assert model.spans("version 3 of 12 parts") == [] == model.spans("")


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_ROWS", 40)
    pick = np.random.default_rng(3)
    base = pick.normal(size=(40, 16))
    rows = [*(base[i % 40] + pick.normal(scale=0.1, size=16) for i in range(150)), *base[:5], *base[:5]]
    data = [(i, list(map(float, np.float32(r)))) for i, r in enumerate(rows)]
    data += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    got = {r["vec_id"]: r for r in vectors.near_vectors(
        spark.createDataFrame(data, "vec_id long, embedding array<float>")).collect()}
    unit = np.array([r for _, r in data[:160]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(160)
    for _ in range(20):
        label = np.array([label[row].min() for row in near])
    assert [got[i]["n_links"] for i in range(160)] == (near.sum(axis=1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(160)] == label.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 905))


def test_warc_records(spark):
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-A: b\r\n\r\n"
    source = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a"}
    page = "<title>T &amp; U</title><p>one<br>two<script>x</script> é".encode()
    rows = spark.createDataFrame([(source, head + page), (None, None), ({"WARC-Type": "request"}, b"x")],
                                 "headers map<string, string>, block binary")
    got = warc.derive_records(rows).collect()
    assert sorted(r["warc_type"] for r in got) == ["conversion", "metadata", "metadata"]
    text = next(r for r in got if r["warc_type"] == "conversion")
    assert bytes(text["block"]).decode() == "one\ntwo é" and text["refers_to"] == "<urn:uuid:1>"
    fields = next(bytes(r["block"]).decode() for r in got if r["refers_to"] and r is not text
                  and r["warc_type"] == "metadata")
    assert "title: T & U\r\n" in fields and "source-x-a: b\r\n" in fields
    assert warc.digest(page) in fields


def test_training_without_examples(spark):
    docs = table(spark, [prose(1, 20), None])
    for some in (docs, docs.limit(0)):
        model = quality.train_quality(some, spark.createDataFrame([(0, 2)], "doc_id long, grade int"))
        assert model is None
        rows = quality.score_quality(some, model, 1).collect()
        assert all(r["accepted"] and r["expected_grade"] is None for r in rows)
        model = toxicity.train_toxicity(some, docs.select("doc_id").limit(0), prior=0.25)
        scores = some.select(toxicity.toxicity(F.col("text"), model)).collect()
        assert len(rows) == len(scores) and all(abs(r[0] - 0.25) < 1e-9 for r in scores)


def test_one_row_per_group_with_odd_ids(spark):
    a, b, c = (prose(i, 80) for i in (11, 12, 13))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (5, c)]
    got = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string"), 3, 3).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, a), (None, b), (5, c)], key=str)


def test_warc_codings_and_repeated_headers():
    import gzip
    page = b"<p>one</p>" * 50
    packed = gzip.compress(page)
    chunks = b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in (packed[:9], packed[9:])) + b"0\r\n\r\n"
    cases = [("gzip", "chunked", chunks, page), ("gzip", "", packed, page), ("gzip", "", page, page),
             ("deflate", "", zlib.compress(page), page), ("deflate", "", zlib.compress(page)[2:-4], page),
             ("", "chunked", page, page), ("br", "", b"x", None), ("gzip", "", b"\x1f\x8bbroken", None)]
    for content, transfer, body, expected in cases:
        http = [("content-encoding", content), ("transfer-encoding", transfer)]
        assert warc.payload(http, body) == expected
    head = b"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\nContent-Encoding: gzip\r\n\r\n"
    metadata, text = warc.records_of({}, head + packed)
    assert metadata["block"].count(b"source-set-cookie: ") == 2
    assert text["block"].decode().split() == ["one"] * 50


def test_quality_rejects_repeated_words_it_never_saw(spark):
    """Texts that stutter are poor whichever word they repeat."""
    texts = [prose(i, 60) for i in range(30)] + [" ".join([f"word{i}"] * 60) for i in range(30)]
    ratings = spark.createDataFrame([(i, int(i < 30)) for i in range(60) if i % 30 < 20], "doc_id long, grade int")
    docs = table(spark, texts)
    scored = quality.score_quality(docs, quality.train_quality(docs, ratings), 1).collect()
    assert all(r["accepted"] == (r["doc_id"] < 30) for r in scored)
