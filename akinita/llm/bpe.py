"""BPE encoding and decoding by forced-boundary splitting.

A byte pair that occurs inside no vocabulary token can never be merged, so a text may be cut
between the two bytes without changing its encoding. White space occurs in no token and cuts
texts into pieces; within a piece, the byte pairs of the vocabulary mark further cuts. Each
fragment is encoded on its own, distinct ones only once while remembered, and the ids are
concatenated. Decoding joins the token strings with blanks, as a tokenizer file without a
decoder asks for.

Reads tokenizer files of the kind "BPE with word ends": NFC, lower case, words by a split
pattern, byte-level symbols, the end of a word as a suffix. Special tokens written in a text
become their ids. Edge cases: null and empty texts have no ids and decode to an empty text;
repeated rows are encoded alike; extra columns stay, save for those named like the outputs.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from itertools import chain
from unicodedata import normalize

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from akinita.llm.words import Words, joined_ids, text_slices
from akinita.session import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
REMEMBERED = 300_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself
    if printable in Latin-1, else the next free one from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class ForcedBoundaryBPE:
    """Encoder and decoder for one tokenizer file, given as its JSON text."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("not a tokenizer file of BPE with word ends")
        vocab, self.end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # White space in the sense of Unicode, as the file's own library reads it.
        self.word_pattern = regex.compile(
            split["pattern"]["Regex"].replace(r"[^\s", r"[^\p{White_Space}"))
        names = {i: t for t, i in chain(vocab.items(), self.special.items())}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.string())
        self.symbols = byte_symbols()
        self.starts = [vocab[s] for s in self.symbols]
        self.finals = [vocab[s + self.end] for s in self.symbols]
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocab[a], vocab[b]] = rank
            self.merged.append(vocab[a + b])
        value = {s: b for b, s in enumerate(self.symbols)}
        self.inside = set()  # byte pairs within tokens; all others force a boundary
        for token in vocab:
            own = [value[c] for c in token.removesuffix(self.end)]
            self.inside.update(zip(own, own[1:]))
        self.pieces: dict[str, bytes] = {}
        self.fragments: dict[tuple[bytes, bool], tuple[int, ...]] = {}

    def fragment(self, raw: bytes, final: bool) -> tuple[int, ...]:
        """Ids of one fragment: the merge of lowest rank first, leftmost among equals."""
        ids = [self.starts[b] for b in raw]
        if final:
            ids[-1] = self.finals[raw[-1]]
        known, merged, none = self.ranks, self.merged, len(self.merged)
        ranks = [known.get(p, none) for p in zip(ids, ids[1:])]
        if len(ids) < 64:
            while ranks and (rank := min(ranks)) < none:
                i = ranks.index(rank)
                ids[i] = merged[rank]
                del ids[i + 1], ranks[i]
                if i:
                    ranks[i - 1] = known.get((ids[i - 1], ids[i]), none)
                if i < len(ranks):
                    ranks[i] = known.get((ids[i], ids[i + 1]), none)
            return tuple(ids)
        # Long fragments: a heap of merges over a linked list, as rescanning is quadratic.
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(rank, i) for i, rank in enumerate(ranks) if rank < none]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if j >= len(ids) or known.get((ids[i], ids[j])) != rank:
                continue
            ids[i], ids[j] = merged[rank], -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (p := (ids[a], ids[b])) in known:
                    heapq.heappush(heap, (known[p], a))
        return tuple(x for x in ids if x >= 0)

    def word(self, word: str) -> tuple[int, ...]:
        """Ids of one word of the split pattern, cut where no token crosses."""
        raw, out, start, inside = word.encode("utf-8", "replace"), (), 0, self.inside
        cuts = [i for i, pair in enumerate(zip(raw, raw[1:]), 1) if pair not in inside]
        for cut in (*cuts, len(raw)):
            key = raw[start:cut], cut == len(raw)
            ids = self.fragments.get(key)
            if ids is None:
                if len(self.fragments) >= REMEMBERED:
                    self.fragments.clear()
                ids = self.fragments[key] = self.fragment(*key)
            out, start = out + ids, cut
        return out

    def piece(self, piece: str) -> bytes:
        """Ids of a piece of text without white space, as 32-bit numbers."""
        ids = self.pieces.get(piece)
        if ids is None:
            found = array("i")
            parts = self.special_pattern.split(piece) if "<" in piece and self.special else [piece]
            for part in parts:
                if part in self.special:
                    found.append(self.special[part])
                    continue
                part = part if part.isascii() else normalize("NFC", part)
                # Letter by letter: the lower case of a final sigma must not depend on its place.
                part = "".join(map(str.lower, part)) if "Σ" in part else part.lower()
                for word in self.word_pattern.findall(part):
                    found.extend(self.word(word))
            if len(self.pieces) >= REMEMBERED:
                self.pieces.clear()
            ids = self.pieces[piece] = found.tobytes()
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text of a slice."""
        words = Words(texts)
        return joined_ids(words, [self.piece(w) for w in words.distinct])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids."""
        return pc.binary_join(pa.ListArray.from_arrays(
            ids.offsets, self.names.take(ids.values)), " ")


def read_tokenizer(path: str | None = None) -> str:
    """JSON text of a tokenizer file; by default the one in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        return file.read()


_LOADED: dict[int, ForcedBoundaryBPE] = {}


def loaded(spec: str) -> ForcedBoundaryBPE:
    """The encoder of this worker process, which keeps what it remembers between batches."""
    key = hash(spec)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ForcedBoundaryBPE(spec)
    return _LOADED[key]


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with the token ids of ``text`` in ``ids`` and their decoding in ``decoded``.
    ``tokenizer`` is the JSON text of a tokenizer file, a few megabytes at most."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def coded(texts: pa.Array) -> pa.Array:
        bpe = loaded(spec.value)
        ids = [bpe.encode(part) for part in text_slices(texts)]
        decoded = [bpe.decode(x) for x in ids]
        kind = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])
        if not ids:
            return pa.array([], kind)
        return pa.StructArray.from_arrays(
            [pa.concat_arrays(ids), pa.concat_arrays(decoded)], ["ids", "decoded"])

    return docs.withColumn("ids", coded("text")).withColumns(
        {"decoded": F.col("ids.decoded"), "ids": F.col("ids.ids")})


def with_digests(coded: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of encoded documents."""
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def corpus_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every document."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return with_digests(encode_and_decode(docs.select("doc_id", "text"), read_tokenizer()))
