"""Benchmark decontamination: which documents contain which test items.

Items are partitioned by size. Each item keeps a MinHash sketch, the smallest hashes of its
five-word shingles, just long enough for its size that a document with the wanted share of
the item must hold at least one of them. However long a document is, a hit in its shingles
therefore finds every item it may contain. Candidates are verified by counting the item's
shingles in the document as text.

Words are compared in lower case without punctuation. Edge cases: null and empty texts and
items of fewer words than a shingle match nothing, as so few words tell no leak from ordinary
prose; repeated items are reported each; rows with a null ``item_id`` are ignored. The result
is a column, so documents need no id and extra columns stay.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from akinita.llm.words import Words, plain, text_slices
from akinita.session import table_path

WIDTH = 5
CONTAINMENT = 0.8
ITEM_BYTES = 32 << 20
FLAG_BITS = 22
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the shingle that starts at each word, and the words at which one starts."""
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words.distinct], np.uint64)[words.codes]
    n = max(0, len(hashes) - WIDTH + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(WIDTH):
        mixed = (mixed ^ hashes[i:i + n]) * MIX
        mixed ^= mixed >> np.uint64(29)
    last = words.offsets[1:] - WIDTH + 1
    full = last > words.offsets[:-1]
    edges = np.zeros(len(hashes) + 2, np.int64)
    np.add.at(edges, words.offsets[:-1][full], 1)
    np.add.at(edges, last[full], -1)
    starts = np.cumsum(edges)[:n] > 0
    return mixed, starts


def shingle_texts(text: str) -> set[str]:
    words = plain(text).split(" ")
    return {" ".join(words[i:i + WIDTH]) for i in range(len(words) - WIDTH + 1)}


@dataclass
class Band:
    """Items of like size: ``needed`` shingles at least make a match; ``hashes`` (sorted) are
    the sketches of the items ``owners``; ``flags`` rules most other hashes out at once."""

    needed: int
    hashes: np.ndarray
    owners: np.ndarray
    flags: np.ndarray


class ItemIndex:
    """Searchable form of one block of test items."""

    def __init__(self, ids: list[int], texts: pa.Array, containment: float):
        self.ids, self.containment = ids, containment
        texts = pc.fill_null(texts, "")
        self.shingles = [shingle_texts(t) for t in texts.to_pylist()]
        words = Words(texts).cores()
        hashes, starts = shingle_hashes(words)
        sketches: dict[int, list] = {}
        for item, (a, b) in enumerate(zip(words.offsets, words.offsets[1:])):
            own = np.unique(hashes[a:b][starts[a:b]])
            if len(own):
                needed = self.needed(len(own))
                sketches.setdefault(len(own).bit_length(), []).append(
                    (needed, item, own[:len(own) - needed + 1]))
        self.bands = []
        for found in sketches.values():
            all_hashes = np.concatenate([s for _, _, s in found])
            owners = np.concatenate([np.full(len(s), item) for _, item, s in found])
            order = np.argsort(all_hashes, kind="stable")
            flags = np.zeros(1 << FLAG_BITS, bool)
            flags[all_hashes >> np.uint64(64 - FLAG_BITS)] = True
            self.bands.append(Band(min(n for n, _, _ in found), all_hashes[order],
                                   owners[order], flags))

    def needed(self, shingles: int) -> int:
        return int(np.ceil(round(self.containment * shingles, 9)))

    def candidates(self, words: Words) -> set[tuple[int, int]]:
        """Pairs of text and item positions that share a sketch hash."""
        hashes, starts = shingle_hashes(words)
        places = np.flatnonzero(starts)
        hashes, text = hashes[places], words.text_ids()[places]
        room = np.bincount(text, minlength=len(words.offsets) - 1)
        found = set()
        for band in self.bands:
            hit = np.flatnonzero(band.flags[hashes >> np.uint64(64 - FLAG_BITS)])
            hit = hit[room[text[hit]] >= band.needed]
            low = np.searchsorted(band.hashes, hashes[hit], side="left")
            high = np.searchsorted(band.hashes, hashes[hit], side="right")
            for place, a, b in zip(*(x[high > low].tolist() for x in (text[hit], low, high))):
                found.update((place, item) for item in band.owners[a:b].tolist())
        return found

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """Per text the contained items with the exact share of their shingles."""
        out: list[list[dict]] = []
        for part in text_slices(texts):
            found: list[list[dict]] = [[] for _ in range(len(part))]
            held: tuple[int, set[str]] = (-1, set())
            for place, item in sorted(self.candidates(Words(part).cores())):
                if held[0] != place:
                    held = place, shingle_texts(part[place].as_py())
                own = self.shingles[item]
                shared = len(own & held[1])
                if shared >= self.needed(len(own)):
                    found[place].append({"item_id": self.ids[item],
                                         "containment": shared / len(own)})
            out += found
        return out


def contained_items(text: Column, items: DataFrame, containment: float = CONTAINMENT) -> Column:
    """Array of ``(item_id, containment)`` for each text. The items are read in blocks of at
    most about ``ITEM_BYTES``, each of which is sent to the executors."""
    items = items.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    kind = "array<struct<item_id: long, containment: double>>"

    def block_column(block: int) -> Column:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        table = own.orderBy("item_id", "text").toArrow()
        index = ItemIndex(table.column("item_id").to_pylist(),
                          pa.array(table.column("text").to_pylist(), pa.string()), containment)
        arrow = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))

        @F.arrow_udf(kind)
        def search(texts: pa.Array) -> pa.Array:
            return pa.array(index.search(texts), arrow)

        return search(text)

    return F.concat(*[block_column(b) for b in range(blocks)])


def decontaminate(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that contain a test item."""
    return docs.where(F.size(contained_items(F.col("text"), items)) == 0)


def corpus_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and test item that it contains, with the share found."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    items = spark.read.parquet(table_path(folder, "benchmark"))
    return (docs.select("doc_id", contained_items(F.col("text"), items).alias("items"))
            .select("doc_id", F.explode("items").alias("item")).select("doc_id", "item.*"))
