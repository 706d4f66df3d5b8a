"""Vector code compression: product quantisation with exact integer arithmetic.

Components become integers, vectors are cut into equal parts, and each part is stored as the
number of its nearest codebook entry. The codebooks are fitted in rounds over all vectors.

Vectors are read once into flat blocks. Within a chunk of vectors, each part's values are sorted
along a Hilbert curve and cut into blocks of near values, which keep the smallest and largest
value of every component and the components' sums. A round first compares these boxes with the
entries: only entries whose least distance to the box is no more than the smallest of all
greatest distances can be nearest to anything in it. Blocks with one such entry add their stored
sums; the others are evaluated with integer arithmetic against their short list. Tasks return
sums per entry, so a round moves a few kilobytes a chunk whatever the table's size.

Edge cases: vectors that are null or hold null or non-finite components are left out, as are
those whose length is no multiple of the number of parts or differs from that of the smallest
remaining ``vec_id``, and those with a component of 65,536 or more in size, whose distances
could exceed 64 bits. With fewer vectors than entries the codebooks are shorter. Repeated ids
are coded row by row; extra columns are ignored; without vectors the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from akinita.session import materialize, new_work_dir, table_path

PARTS = 16
ENTRIES = 64
ROUNDS = 2
UNITS = 256  # integers per 1.0 of a component
LARGEST = 65_536
CHUNK_VALUES = 1 << 21
BLOCK_ROWS = 64
MERGE_GROUPS = 512


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Position of integer points (rows) along a Hilbert curve through their bounding cube.

    Each bit level, from the highest, walks over the axes: a set bit inverts the lower bits of
    the first axis, a clear one swaps them with the first axis. Gray decoding then gives the
    position. Only as many axes and bits count as fit into 63 bits: the key orders rows for
    compact blocks and carries no result."""
    axes = min(points.shape[1], 60)
    bits = max(1, min(16, 60 // axes))
    low = points.min(axis=0)
    span = int((points.max(axis=0) - low).max())
    x = ((points[:, :axes] - low[:axes]) >> max(0, span.bit_length() - bits)).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(axes):
            set_ = (x[axis] >> level & 1).astype(bool)
            swap = np.where(set_, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(set_, below, swap)
            x[axis] ^= swap
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(axes):
            key = key << 1 | (x[axis] >> level & 1)
    return key


def pack_chunk(values: np.ndarray, parts: int) -> dict[str, bytes]:
    """The flat blocks of a chunk of integer vectors (rows): for every part the order of the
    rows along the curve, the values in that order, and each block's box and sums."""
    n, width = len(values), values.shape[1] // parts
    starts = np.arange(0, n, BLOCK_ROWS)
    orders, sorted_, low, high, sums = [], [], [], [], []
    for part in np.split(values, parts, axis=1):
        order = np.argsort(hilbert_keys(part), kind="stable")
        part = part[order]
        orders.append(order.astype("<i4"))
        sorted_.append(part.astype("<i4"))
        low.append(np.minimum.reduceat(part, starts))
        high.append(np.maximum.reduceat(part, starts))
        sums.append(np.add.reduceat(part, starts))
    return {"width": width, "orders": np.concatenate(orders).tobytes(),
            "data": np.concatenate(sorted_).tobytes(),
            "low": np.concatenate(low).astype("<i8").tobytes(),
            "high": np.concatenate(high).astype("<i8").tobytes(),
            "sums": np.concatenate(sums).astype("<i8").tobytes()}


def short_lists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """For each box (rows of ``low`` and ``high``) which entries may be nearest to a point in it."""
    below, above = low[:, None] - book, book - high[:, None]
    least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
    greatest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
    return least <= greatest.min(axis=1, keepdims=True)


def nearest(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest entry, the lowest among equals, and its squared distance."""
    distance = np.zeros((len(points), len(book)), np.int64)
    for axis in range(points.shape[1]):
        distance += (points[:, axis, None] - book[:, axis]) ** 2
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(points)), best]


class Chunk:
    """A stored chunk, opened for one round."""

    def __init__(self, row: dict, parts: int):
        width = row["width"]
        self.orders = np.frombuffer(row["orders"], "<i4").reshape(parts, -1)
        self.data = np.frombuffer(row["data"], "<i4").reshape(parts, -1, width)
        self.low, self.high, self.sums = (np.frombuffer(row[name], "<i8").reshape(parts, -1, width)
                                          for name in ("low", "high", "sums"))

    def blocks(self, part: int, book: np.ndarray) -> Iterator[tuple[slice, int, np.ndarray]]:
        """Rows, number and short list of each block of a part."""
        rows = self.data.shape[1]
        for i, fits in enumerate(short_lists(self.low[part], self.high[part], book)):
            yield slice(i * BLOCK_ROWS, min(rows, (i + 1) * BLOCK_ROWS)), i, np.flatnonzero(fits)

    def totals(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many parts have each entry as nearest, and the sums of their components."""
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for part, book in enumerate(books):
            for rows, i, fits in self.blocks(part, book):
                if len(fits) == 1:
                    counts[part, fits[0]] += rows.stop - rows.start
                    sums[part, fits[0]] += self.sums[part, i]
                    continue
                points = self.data[part, rows].astype(np.int64)
                best = fits[nearest(points, book[fits])[0]]
                np.add.at(counts[part], best, 1)
                np.add.at(sums[part], best, points)
        return counts, sums

    def codes(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per vector the nearest entries of its parts and the summed squared distance."""
        codes = np.zeros((self.data.shape[1], len(books)), np.uint8)
        error = np.zeros(len(codes), np.int64)
        for part, book in enumerate(books):
            for rows, _, fits in self.blocks(part, book):
                best, distance = nearest(self.data[part, rows].astype(np.int64), book[fits])
                own = self.orders[part, rows]
                codes[own, part] = fits[best]
                error[own] += distance
        return codes, error


def smallest_ids(ids: DataFrame, n: int) -> list[int]:
    """The ``n`` smallest ids of a one-column table. Tasks keep ``n`` each; these meet in a
    fixed number of groups first, so that no task reads from all others."""
    (name,) = ids.columns
    own = Window.partitionBy("group").orderBy(name)
    least = (ids.withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
             .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= n))
    return [r[0] for r in least.select(name).orderBy(name).limit(n).collect()]


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of the vectors in ``(vec_id, embedding, label)``, and the codebooks.

    Returns ``(vec_id, label, code, error)``, with one byte a part in ``code``, and an array of
    integers by part, entry and component. ``entries`` is 256 at most. The codebooks start as
    the parts of the smallest ids' vectors; a round gives every entry the mean of the parts
    nearest to it, rounded down, and leaves entries without any as they are."""
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "codes")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    rows = vectors.select("vec_id", "embedding", "label").where(
        usable & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
    length = rows.agg(F.min_by(F.size("embedding"), F.struct("vec_id", "embedding"))).first()[0]
    kind = "vec_id long, label long, code binary, error long"
    if length is None:
        return spark.createDataFrame([], kind), np.zeros((parts, 0, 0), np.int64)
    rows = rows.where(F.size("embedding") == length)
    ids = smallest_ids(rows.select("vec_id"), entries)
    start = rows.where(F.col("vec_id").isin(ids)).orderBy("vec_id", "embedding").limit(entries)
    books = np.floor(np.array([r["embedding"] for r in start.collect()], np.float64) * UNITS)
    books = books.astype(np.int64).reshape(len(books), parts, -1).transpose(1, 0, 2).copy()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, CHUNK_VALUES // length)
        for batch in batches:
            for i in range(0, len(batch), size):
                part = batch.slice(i, size)
                values = part.column("embedding").flatten().to_numpy(zero_copy_only=False)
                values = np.floor(values.astype(np.float64) * UNITS).astype(np.int64)
                packed = pack_chunk(values.reshape(len(part), -1), parts)
                yield pa.RecordBatch.from_pylist([packed | {
                    "ids": part.column("vec_id").to_pylist(),
                    "labels": part.column("label").to_pylist()}], schema)

    schema = pa.schema([("width", pa.int32()), *((n, pa.binary()) for n in
                       ("orders", "data", "low", "high", "sums")),
                        ("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64()))])
    chunks = materialize(rows.mapInArrow(
        pack, "width int, orders binary, data binary, low binary, high binary, sums binary, "
              "ids array<long>, labels array<long>"), f"{folder}/chunks")

    for _ in range(rounds):
        def total(batches, books=books):
            counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
            for batch in batches:
                for row in batch.to_pylist():
                    more = Chunk(row, parts).totals(books)
                    counts += more[0]
                    sums += more[1]
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({
                "entry": pa.array(used, pa.int32()), "n": pa.array(counts.ravel()[used]),
                "sums": pa.array(list(sums.reshape(counts.size, -1)[used]), pa.list_(pa.int64()))})

        found = (chunks.select("width", "orders", "data", "low", "high", "sums")
                 .mapInArrow(total, "entry int, n long, sums array<long>")
                 .groupBy("entry").agg(F.sum("n").alias("n"), *(
                     F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(books.shape[2]))))
        books = books.copy()
        for entry, n, *sums in found.collect():
            books[divmod(entry, books.shape[1])] = [s // n for s in sums]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, error = Chunk(row, parts).codes(books)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(row["labels"], pa.int64()),
                     pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                    ["vec_id", "label", "code", "error"])

    return materialize(chunks.mapInArrow(coded, kind), f"{folder}/codes"), books


def corpus_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """``(vec_id, code, error, label_error, codebooks_sha256)`` of all embeddings; ``code`` in
    hexadecimal digits, ``label_error`` summed over the vectors of the same label."""
    codes, books = compress_vectors(spark.read.parquet(table_path(folder, "embeddings")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
