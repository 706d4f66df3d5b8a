"""Near-duplicate embeddings by quantised tile products.

Vectors are scaled to length one and rounded to int8. Tiles of them are multiplied with each
other; the length of each vector's rounding error bounds how far a product can be off. Only
pairs that may reach the threshold within that bound are computed again from the original
components in double precision, so no pair is missed and none is linked wrongly.

Equal vectors are compared once. A tile pair returns link counts and spanning links, so a
group of like vectors costs a few rows a vector, not one a pair.

Edge cases: vectors that are null, empty or zero, or hold null or non-finite components, link
with nothing; vectors of different lengths do not link; repeated ids are rows of their own
for counting; extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from akinita.llm.components import connected_components
from akinita.session import materialize, new_work_dir, table_path

COSINE = 0.95
TILE_ROWS = 4096
STRIP_ROWS = 512


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 form, scale and error length of each vector (rows) after scaling to length one."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    unit = vectors / largest  # first to a safe range, as squares of components may overflow
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows in double precision."""
    a = a / np.abs(a).max(axis=1, keepdims=True)
    b = b / np.abs(b).max(axis=1, keepdims=True)
    dot = np.einsum("ij,ij->i", a, b)
    return dot / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float):
    """Yields positions ``(in a, in b)`` of the pairs with at least the threshold."""
    (qa, sa, ea), (qb, sb, eb) = quantise(a), quantise(b)
    # Sums of int8 products are exact in single precision up to 2**24.
    kind = np.float32 if a.shape[1] * 127 * 127 < 1 << 24 else np.float64
    right = qb.astype(kind).T
    for i in range(0, len(a), STRIP_ROWS):
        strip = slice(i, i + STRIP_ROWS)
        product = qa[strip].astype(kind) @ right
        # |true - product| <= ea + eb + ea * eb, with a little room for rounding.
        least = threshold - ea[strip, None] * (1 + eb.max()) - eb.max() - 1e-5
        x, y = np.nonzero(product >= least / (sa[strip, None] * sb[None, :]))
        near = (product[x, y] * sa[i + x] * sb[y]
                >= threshold - ea[i + x] * (1 + eb[y]) - eb[y] - 1e-5)
        x, y = x[near] + i, y[near]
        for k in range(0, len(x), 1 << 16):
            p, q = x[k:k + (1 << 16)], y[k:k + (1 << 16)]
            real = cosines(a[p], b[q]) >= threshold
            yield p[real], q[real]


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links with the same components as ``a``-``b``: each node to its group's smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def near_vectors(vectors: DataFrame, threshold: float = COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``(vec_id, embedding)``."""
    folder = new_work_dir(vectors.sparkSession, "vectors")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    distinct = materialize(
        rows.where("embedding is not null").groupBy("embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), f"{folder}/distinct")
    tiles = 1 + distinct.count() // TILE_ROWS

    def pack(group: pa.Table) -> pa.Table:
        values = group.column("embedding").combine_chunks().flatten()
        return pa.table({
            "length": group.column("length")[:1], "tile": group.column("tile")[:1],
            "firsts": [group.column("first").to_numpy().tobytes()],
            "copies": [group.column("copies").to_numpy().tobytes()],
            "data": [values.to_numpy().astype("<f8" if values.type == pa.float64() else "<f4")
                     .tobytes()]})

    packed = materialize(
        distinct.withColumns({"length": F.size("embedding"),
                              "tile": F.pmod(F.xxhash64("first"), F.lit(tiles)).cast("int")})
        .groupBy("length", "tile").applyInArrow(
            pack, "length int, tile int, firsts binary, copies binary, data binary"),
        f"{folder}/tiles")
    wide = distinct.schema["embedding"].dataType.elementType.typeName() == "double"

    def compare(batches):
        def opened(row, side):
            firsts = np.frombuffer(row["firsts" + side], np.int64)
            data = np.frombuffer(row["data" + side], "<f8" if wide else "<f4")
            return (firsts, np.frombuffer(row["copies" + side], np.int64),
                    data.reshape(len(firsts), -1).astype(np.float64))

        for batch in batches:
            for i in range(len(batch)):
                row = {n: c[i].as_py() for n, c in zip(batch.schema.names, batch.columns)}
                (ids, copies, a), (ids_2, copies_2, b) = opened(row, ""), opened(row, "_2")
                same = row["tile"] == row["tile_2"]
                count, count_2, found = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64), []
                for x, y in linked_pairs(a, b, threshold):
                    if same:
                        x, y = x[x != y], y[x != y]
                    count += np.bincount(x, copies_2[y], len(a)).astype(np.int64)
                    count_2 += np.bincount(y, copies[x], len(b)).astype(np.int64)
                    found.append(star_links(ids[x], ids_2[y]))
                counts = [(ids[count > 0], count[count > 0])]
                if not same:
                    counts.append((ids_2[count_2 > 0], count_2[count_2 > 0]))
                node = np.concatenate([*(c[0] for c in counts), *(f[0] for f in found)])
                linked = sum(len(c[0]) for c in counts)
                other = np.concatenate([np.zeros(linked, np.int64), *(f[1] for f in found)])
                links = np.concatenate([*(c[1] for c in counts),
                                        np.zeros(len(node) - linked, np.int64)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node), pa.array(other, mask=np.arange(len(node)) < linked),
                     pa.array(links)], ["a", "b", "n"])

    # Each tile goes to every tile pair it is part of; pairs spread evenly over the tasks.
    second = packed.select("length", *(F.col(c).alias(c + "_2") for c in packed.columns[1:]))
    pairs = packed.withColumn("tile_2", F.explode(F.sequence("tile", F.lit(tiles - 1)))).join(
        second.withColumn("tile", F.explode(F.sequence(F.lit(0), "tile_2"))),
        ["length", "tile", "tile_2"])
    found = materialize(pairs.mapInArrow(compare, "a long, b long, n long"), f"{folder}/found")
    counts = found.where("b is null").groupBy(F.col("a").alias("first")).agg(
        F.sum("n").alias("links"))
    named = connected_components(found.where("b is not null").select("a", "b"))
    groups = (distinct.join(counts, "first", "left")
              .join(named, F.col("first") == F.col("node"), "left")
              .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                      .alias("links"), F.coalesce("component", "first").alias("component")))
    component = F.coalesce("component", "vec_id")
    return rows.join(groups, "embedding", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def corpus_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95 or more."""
    return near_vectors(spark.read.parquet(table_path(folder, "embeddings")))
