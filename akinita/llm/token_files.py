"""Token ids as ORC files for training and lookup.

Documents are written in ascending ``doc_id`` order, one row each. ORC stores the ids with
integer run-length encoding. Stripes can be read in parallel; file, stripe and row-group
statistics and Bloom filters on ``doc_id`` let a reader of a few documents skip the rest.

Edge cases: a null or empty text has only the end id; rows without ``doc_id`` come first;
rows that share a ``doc_id`` are all kept, next to each other; extra columns are not stored;
an empty table gives files without rows.
"""

from __future__ import annotations

import json
import os
from array import array
from unicodedata import normalize
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from akinita.llm.bpe import read_tokenizer
from akinita.llm.words import Words, joined_ids, text_slices
from akinita.session import new_work_dir, table_path

END_ID = 1
REMEMBERED = 700_000
BATCH_WORDS = 20_000
JOINED_WORDS = 200
OUTER = '.,;:!?#$%&*()"-'
ORC = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
       "orc.create.index": "true", "orc.row.index.stride": "1000",
       "orc.stripe.size": str(32 << 20), "compression": "zstd"}


def word_parts(word: str) -> tuple[str, ...]:
    """A word as letters and the punctuation around them, where a vocabulary with word ends
    keeps them apart in any case; else the word as it is. The letters count in the form that the
    tokenizer reads, as some become a letter and a mark, which joins punctuation."""
    inner = word.strip(OUTER)
    if inner.isascii():
        if not inner.isalpha():
            return (word,)
    elif not normalize("NFC", inner).lower().isalpha():
        return (word,)
    if len(inner) == len(word):
        return (word.lower() if word.isascii() else word,)
    at = word.find(inner)
    parts = word[:at], inner.lower() if inner.isascii() else inner, word[at + len(inner):]
    return tuple(filter(None, parts))


class LibraryEncoder:
    """Encodes slices of texts with the tokenizers library.

    Where a vocabulary marks word ends, white space only separates words, so each distinct
    word is encoded once while remembered. Other tokenizers get whole texts."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix = json.loads(spec)["model"].get("end_of_word_suffix")
        self.by_word = bool(suffix)
        self.known: dict[str, bytes] = {}
        if suffix:
            vocab = self.tokenizer.get_vocab()
            self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
            self.ends_word[[i for token, i in vocab.items() if token.endswith(suffix)]] = True

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        """Remember the ids of words, as the bytes of 32-bit numbers.

        Words of letters are encoded many at a time, joined by blanks, as each call costs more
        than a word. Every word has at least one token that ends a word; where a joined text
        has one for each, these tell its words apart, else its words are encoded singly."""
        letters = [w for w in words if w.isalpha()]
        single = [w for w in words if not w.isalpha()]
        groups = [letters[i:i + JOINED_WORDS] for i in range(0, len(letters), JOINED_WORDS)]
        for group, ids in zip(groups, self.ids([" ".join(g) for g in groups])):
            flat = np.array(ids, np.int32)
            ends = (4 * (np.flatnonzero(self.ends_word[flat]) + 1)).tolist()
            if len(ends) == len(group):
                raw = flat.tobytes()
                self.known.update((w, raw[a:b]) for w, a, b in zip(group, [0, *ends], ends))
            else:
                single += group
        self.known.update((w, array("i", ids).tobytes()) for w, ids in zip(single, self.ids(single)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self.by_word:
            return pa.array(self.ids(texts.to_pylist()), pa.list_(pa.int32()))
        words = Words(texts)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        parts = {w: word_parts(w) for w in words.distinct if w not in known}
        new = [*{p for own in parts.values() for p in own if p not in known}]
        for i in range(0, len(new), BATCH_WORDS):
            self.learn(new[i:i + BATCH_WORDS])
        for word, own in parts.items():
            if word not in known:
                known[word] = known[own[0]] if len(own) == 1 else b"".join([known[p] for p in own])
        return joined_ids(words, [known[w] for w in words.distinct])


_LOADED: dict[int, LibraryEncoder] = {}


def token_ids(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """Token ids of a text column; ``tokenizer`` is the JSON text of a tokenizer file."""
    spec = spark.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        key = hash(spec.value)
        if key not in _LOADED:
            _LOADED.clear()
            _LOADED[key] = LibraryEncoder(spec.value)
        parts = [_LOADED[key].encode(part) for part in text_slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encoded(text)


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Write ``(doc_id, ids)`` of ``docs`` as ORC files in a new folder ``path``. Texts are
    sorted before they are encoded, so that each is encoded once."""
    ids = F.concat(token_ids(docs.sparkSession, F.col("text"), tokenizer), F.array(F.lit(end_id)))
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .select("doc_id", ids.alias("ids")).write.options(**ORC).orc(path))


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The stored documents, or those with the given ids, found through the files' indexes."""
    rows = spark.read.schema("doc_id long, ids array<int>").orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)``: where each document lies in the sequence of
    all ids, and a checksum of its ids as little-endian 32-bit numbers.

    Running sums are taken within each file; the files' totals give their starts."""

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        flat, ends = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
        return pa.array([crc32(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())

    rows = read_tokens(spark, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), checksum("ids").alias("ids_crc32"),
        F.col("_metadata.file_name").alias("file"))
    before = (Window.partitionBy("file").orderBy("doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    # One row a file, in the order of the documents that they hold.
    files = read_tokens(spark, path).groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.sum(F.size("ids")).alias("total"), F.min("doc_id").alias("least"))
    earlier = Window.orderBy("least").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    return (rows.withColumn("within", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
            .join(starts, "file")
            .select("doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens",
                    "ids_crc32"))


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and return their positions as read back."""
    path = new_work_dir(spark, "tokens")
    write_tokens(spark.read.parquet(table_path(folder, "documents")), read_tokenizer(), path)
    return token_positions(spark, path)
