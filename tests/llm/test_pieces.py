"""Piece ids and decoded texts against the library of the model format."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from akinita.llm import pieces


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=pieces.read_model())


@pytest.fixture(scope="module")
def encoder():
    return pieces.BacktrackingEncoder(pieces.read_model())


def same(encoder, library, texts):
    ids = encoder.encode(pa.array(texts, pa.string()))
    want = library.encode(texts, add_eos=True)
    assert ids.to_pylist() == want
    assert encoder.decode(ids).to_pylist() == library.decode(want)


def test_odd_texts(encoder, library):
    same(encoder, library, [
        "", " ", "  ", "a", " a", "a ", "a  b", "\n", "\n a", "\x00", "▁a", "a▁ b", "é", "😀 b",
        "<s>", "</s> a", "<0x41>", "<unk>", "a\tb", "Ａ", "　 a", "a" * 5000, "漢字" * 900, " " * 77])
    same(encoder, library, [" " * n + word for n in range(40) for word in ("", "t", "\n", "xq")])


def test_random_texts(encoder, library):
    pick = random.Random(11)
    parts = ["a", "e", "t", "h", "in", "the", " ", "  ", "\n", "s", "ing", "qu", "0", "é", "я", "на",
             "漢", "😀", ".", ",", "-", "=", "__", "..."]
    same(encoder, library, ["".join(pick.choices(parts, k=pick.randint(1, 60))) for _ in range(5000)])


def test_steps_back_from_failed_positions(encoder, library):
    """Every vocabulary entry as a text of its own, which has many merges that cross."""
    same(encoder, library, list(encoder.id))


def test_bytes_that_are_no_text(encoder, library):
    ids = [3 + byte for byte in (0xE2, 0x82, 0x41, 0xFF)]
    assert encoder.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [library.decode(ids)]


def test_spark_rows(spark, library):
    rows = [(1, None, "x"), (2, "", "x"), (3, "two words", "x"), (3, "two words", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = pieces.encode_and_decode(docs, pieces.read_model())
    assert sorted((r["doc_id"], r["ids"], r["decoded"]) for r in got.collect()) == [
        (i, library.encode(t or "", add_eos=True), t or "") for i, t, _ in rows]
    assert pieces.encode_and_decode(docs.limit(0), pieces.read_model()).count() == 0
