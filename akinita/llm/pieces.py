"""SentencePiece encoding and decoding of merge-type models by backtracking.

A sequence of pieces is what merging would give exactly if every two neighbours are: merging
their joint text again returns the same two pieces. The encoder therefore walks through a text,
takes the longest piece that an Aho-Corasick automaton matches at each position, and checks it
against the piece before. If they are not compatible it tries the next shorter piece; where none
fits, it marks the position as failed in a bitfield and steps back. Each position fails once at
most, so the work grows with the length of the text.

No piece holds a blank after another character, so texts are cut before blanks and distinct
words are encoded once while remembered. Characters that no piece holds become byte pieces.

Edge cases: null and empty texts have only the end id and decode to an empty text; the word
boundary sign U+2581 counts as a blank and decodes as one, as in the library of the format;
repeated rows are encoded alike; extra columns stay, save for those named like the outputs.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from akinita.llm.bpe import with_digests
from akinita.llm.words import text_slices
from akinita.session import table_path

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"
REMEMBERED = 400_000
REMEMBERED_PAIRS = 500_000
SLICE_BYTES = 6 << 20


class BacktrackingEncoder:
    """Encoder and decoder for one model file, given as its bytes. The library of the format
    only reads the file."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        if library.normalize(" Ａ  b ") != f"{BLANK * 2}Ａ{BLANK * 2}b{BLANK}":
            raise ValueError("the model changes texts before it encodes them")
        size = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(size)]
        bytes_ = {i: int(names[i][3:-1], 16) for i in range(size) if library.is_byte(i)}
        self.byte = {byte: array("i", [i]).tobytes() for i, byte in bytes_.items()}
        special = {i for i in range(size) if library.is_control(i) or library.is_unknown(i)}
        self.id = {names[i]: i for i in range(size) if i not in special and not library.is_byte(i)}
        letters = {c for name in self.id for c in name}
        if (len(self.byte) < 256 or not letters <= self.id.keys()
                or any(map(library.is_unused, range(size)))
                or any(BLANK in name.lstrip(BLANK) for name in self.id)):
            raise ValueError("not a merge-type model with bytes and blanks at the start of words")
        self.end = library.eos_id()
        self.names, self.length = names, list(map(len, names))
        known = "".join(map(re.escape, sorted(letters)))
        self.known, self.unknown = re.compile(f"[{known}]+"), re.compile(f"[^{known}]")
        # Signs that stand behind a letter or digit in no piece: words end before them.
        joined = {b for name in self.id for a, b in zip(name, name[1:]) if a.isalnum()}
        signs = "".join(re.escape(c) for c in sorted(letters - joined) if not c.isalnum())
        self.cut = re.compile(rf"(?<=[^\W_])(?=[{signs}])")
        self.end = library.eos_id()
        self.names, self.length = names, list(map(len, names))
        known = "".join(map(re.escape, sorted(letters)))
        self.known, self.unknown = re.compile(f"[{known}]+"), re.compile(f"[^{known}]")
        # If no piece has another sign after a letter or digit, words end before such a sign.
        crossing = any(re.search(r"\w\W", name) for name in self.id)
        self.parts = re.compile(r"(?s).+" if crossing else r"\W*\w+|\W+")
        self.raw = pa.array([b"" if library.is_control(i) else bytes([bytes_[i]]) if i in bytes_
                             else names[i].replace(BLANK, " ").encode() for i in range(size)],
                            pa.binary())

        self.matcher = ahocorasick.Automaton()
        self.shorter = [-1] * size  # the longest piece that a piece begins with
        self.merges: dict[tuple[int, int], tuple[float, int]] = {}
        for name, i in self.id.items():
            self.matcher.add_word(name, i)
            cost = -library.get_score(i)
            for cut in range(1, len(name)):
                first, second = self.id.get(name[:cut]), self.id.get(name[cut:])
                if first is not None:
                    self.shorter[i] = first
                    if second is not None:
                        self.merges[first, second] = cost, i
        self.matcher.make_automaton()
        self.fragments: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def merged(self, text: str) -> list[int]:
        """Pieces of a short text by merging: the best score first, leftmost among equals."""
        ids, none = [self.id[c] for c in text], (float("inf"), -1)
        found = [self.merges.get(p, none) for p in zip(ids, ids[1:])]
        while found:
            best = min(found, key=lambda x: x[0])
            if best is none:
                break
            i = next(k for k, x in enumerate(found) if x[0] == best[0])
            ids[i:i + 2] = [found[i][1]]
            del found[i]
            if i:
                found[i - 1] = self.merges.get((ids[i - 1], ids[i]), none)
            if i < len(found):
                found[i] = self.merges.get((ids[i], ids[i + 1]), none)
        return ids

    def compatible(self, first: int, second: int) -> bool:
        """Whether merging the joint text of two pieces gives the two again."""
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.pairs.clear()
        fits = self.pairs[first, second] = self.merged(
            self.names[first] + self.names[second]) == [first, second]
        return fits

    def fragment(self, text: str) -> list[int]:
        """Pieces of a text whose characters all occur in the vocabulary."""
        size, length, shorter, pairs = len(text), self.length, self.shorter, self.pairs
        longest = [0] * (size + 1)
        for last, piece in self.matcher.iter(text):  # later matches at a start are longer
            longest[last + 1 - length[piece]] = piece
        failed = bytearray(size // 8 + 1)
        piece = longest[0]
        ids, at = [], 0
        while at < size:
            end = at + length[piece]
            if failed[end >> 3] >> (end & 7) & 1:
                fits = False
            elif ids:
                fits = pairs.get((ids[-1], piece))
                if fits is None:
                    fits = self.compatible(ids[-1], piece)
            else:
                fits = True
            if fits:
                ids.append(piece)
                at, piece = end, longest[end]
            elif shorter[piece] >= 0:
                piece = shorter[piece]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = ids.pop()
                at -= length[piece]
        return ids

    def remembered(self, text: str) -> bytes:
        """Ids of a fragment as the bytes of 32-bit numbers, which take little memory."""
        ids = self.fragments.get(text)
        if ids is None:
            if len(self.fragments) >= REMEMBERED:
                self.fragments.clear()
            ids = self.fragments[text] = array("i", self.fragment(text)).tobytes()
        return ids

    def word(self, word: str, blanks: int) -> bytes:
        """Ids of a word after some blanks, as the bytes of 32-bit numbers."""
        text, found, at = BLANK * blanks + word, [], 0
        if not self.unknown.search(text):
            return b"".join(map(self.remembered, self.cut.split(text)))
        for run in self.known.finditer(text):
            found += [self.byte[b] for b in text[at:run.start()].encode()]
            found += map(self.remembered, self.cut.split(run[0]))
            at = run.end()
        return b"".join([*found, *(self.byte[b] for b in text[at:].encode())])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text of a slice, the end id last."""
        texts = pc.replace_substring(texts, BLANK, " ")
        lists = pc.split_pattern(texts, " ")
        encoded = lists.flatten().dictionary_encode()
        words = encoded.dictionary.to_pylist()
        codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        offsets = lists.offsets.to_numpy().astype(np.int64)
        offsets = offsets - offsets[0]
        last = np.zeros(len(codes) + 1, bool)
        last[offsets[1:] - 1] = True
        last = last[:-1]
        # A blank stands before every part. Empty parts are further blanks before the next one.
        empty = codes == (words.index("") if "" in words else -1)
        kept = ~empty | last
        place = np.flatnonzero(kept)
        blanks = np.diff(place, prepend=-1)
        no_text = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        blanks[np.searchsorted(place, offsets[1:][no_text] - 1)] = 0
        most = int(blanks.max(initial=0)) + 1
        distinct, codes = np.unique(codes[kept] * most + blanks, return_inverse=True)
        ids = [self.word(words[k // most], k % most) for k in distinct.tolist()]
        offsets = np.append(0, np.cumsum(kept))[offsets]
        codes = np.insert(codes, offsets[1:], len(ids))
        ids.append(array("i", [self.end]).tobytes())
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)).astype(np.int32)),
                                        pa.array(np.frombuffer(b"".join(ids), np.int32)))
        ends = np.append(0, np.cumsum(size[codes]))[offsets + np.arange(len(offsets))]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                        flat.take(pa.array(codes)).flatten())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids, without the blank that encoding puts before it."""
        raw = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.raw.take(ids.values)), b"")
        try:
            texts = raw.cast(pa.string())
        except pa.ArrowInvalid:  # bytes that are no text, which encoding never gives
            texts = pa.array([x.decode("utf-8", "each_byte") for x in raw.to_pylist()], pa.string())
        return pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)


codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def read_model(path: str | None = None) -> bytes:
    """Bytes of a model file; by default the one in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    with open(path, "rb") as file:
        return file.read()


_LOADED: dict[int, BacktrackingEncoder] = {}


def loaded(model: bytes) -> BacktrackingEncoder:
    """The encoder of this worker process, which keeps what it remembers between batches."""
    key = hash(model)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = BacktrackingEncoder(model)
    return _LOADED[key]


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with the piece ids of ``text`` in ``ids`` and their decoding in ``decoded``.
    ``model`` holds the bytes of a model file, a few megabytes at most."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def coded(texts: pa.Array) -> pa.Array:
        encoder = loaded(shared.value)
        ids = [encoder.encode(part) for part in text_slices(texts, SLICE_BYTES)]
        decoded = [encoder.decode(x) for x in ids]
        kind = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])
        if not ids:
            return pa.array([], kind)
        return pa.StructArray.from_arrays(
            [pa.concat_arrays(ids), pa.concat_arrays(decoded)], ["ids", "decoded"])

    return docs.withColumn("ids", coded("text")).withColumns(
        {"decoded": F.col("ids.decoded"), "ids": F.col("ids.ids")})


def corpus_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the piece ids and of the decoded text of every document."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return with_digests(encode_and_decode(docs.select("doc_id", "text"), read_model()))
