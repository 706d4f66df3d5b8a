"""SimHash near-duplicates through a distributed vantage-point tree.

Each document gets a 64-bit fingerprint of its word shingles. The distinct fingerprints are
dealt to the leaves of a vantage-point tree by their Hamming distance to the vantage points.
For a search radius r, a branch whose distances all differ by more than r from the query's
distance cannot hold a match (triangle inequality) and is skipped; the query visits all other
leaves. So every pair within the radius is found, and only within leaves.

Edge cases: a null or empty text has fingerprint zero and links like any other; a text with
fewer words than a shingle is one shingle; equal texts share a fingerprint and are compared
once. A row without ``doc_id`` gets the component of its fingerprint, which is null if no row
of that component has an id. Extra columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from akinita.llm.components import Forest, connected_components
from akinita.session import materialize, new_work_dir, table_path

SEED = 42
SAMPLE = 20_000
LEAF_ROWS = 8192
BLOCK_ROWS = 16_384


def simhash(text: str, width: int) -> int:
    """Unsigned fingerprint of one text: bit i is set if more than half of the shingle
    hashes have it. Only A-Z are lower-cased; words end at ASCII white space."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = np.frombuffer(b" ".join(words), np.uint8)
    gaps = np.flatnonzero(line == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(line))
    width = min(width, len(words))
    raw, digest = line.tobytes(), xxhash.xxh64_intdigest
    starts, ends = starts[:len(starts) - width + 1].tolist(), ends[width - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for i in range(0, len(starts), 1 << 16):
        hashes = np.array([digest(raw[a:b], SEED) for a, b in
                           zip(starts[i:i + (1 << 16)], ends[i:i + (1 << 16)])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    set_bits = counts * 2 > len(starts)
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, width: int) -> Column:
    """The fingerprint as a signed long."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        found = np.array([simhash(t.as_py() or "", width) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return hashed(text)


@dataclass
class VantageTree:
    """A complete binary tree: node i has the children 2i+1 (nearer than ``radii[i]`` to
    ``points[i]``) and 2i+2. Leaves are numbered from left to right."""

    points: np.ndarray
    radii: np.ndarray
    depth: int

    @classmethod
    def build(cls, sample: np.ndarray, depth: int) -> VantageTree:
        """Vantage points are sample members with widely spread distances."""
        inner = (1 << depth) - 1
        points, radii = np.zeros(inner, np.uint64), np.zeros(inner, np.int64)
        members = {0: sample}
        for node in range(inner):
            own = members.pop(node)
            if not len(own):
                own = sample
            tries = own[:: max(1, len(own) // 16)][:16]
            apart = np.bitwise_count(tries[:, None] ^ own[None, :4096]).astype(np.int64)
            best = int(apart.var(axis=1).argmax())
            distance = np.bitwise_count(own ^ tries[best]).astype(np.int64)
            points[node], radii[node] = tries[best], int(np.median(distance))
            near = distance < radii[node]
            members[2 * node + 1], members[2 * node + 2] = own[near], own[~near]
        return cls(points, radii, depth)

    def visits(self, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows ``(position, leaf, home)``: the leaves that may hold matches of each
        fingerprint, and which of them it belongs to. Leaves left of the home leaf are left
        out, because the members of those leaves visit this one."""
        at = np.arange(len(prints))
        node, home = np.zeros(len(prints), np.int64), np.ones(len(prints), bool)
        for _ in range(self.depth):
            distance = np.bitwise_count(prints[at] ^ self.points[node]).astype(np.int64)
            near, edge = distance < self.radii[node], self.radii[node]
            left, right = distance - radius < edge, distance + radius >= edge
            node, home, at = (
                np.concatenate([2 * node[left] + 1, 2 * node[right] + 2]),
                np.concatenate([(home & near)[left], (home & ~near)[right]]),
                np.concatenate([at[left], at[right]]))
        leaf = node - ((1 << self.depth) - 1)
        own = np.zeros(len(prints), np.int64)
        own[at[home]] = leaf[home]
        keep = leaf >= own[at]
        return at[keep], leaf[keep], home[keep]


def close_pairs(stored: np.ndarray, asking: np.ndarray, radius: int):
    """Yields positions ``(stored, asking)`` of the pairs within the radius, slice by slice."""
    step = max(1, (1 << 21) // max(1, len(stored)))
    for i in range(0, len(asking), step):
        distance = np.bitwise_count(asking[i:i + step, None] ^ stored[None, :])
        a, s = np.nonzero(distance <= radius)
        yield s, a + i


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``radius`` bits.

    ``prints`` holds distinct values ``print`` with their smallest document id ``first``.
    Groups of mutually close fingerprints come back as spanning links, not as all pairs."""
    total = prints.count()
    depth = max(0, int(np.ceil(np.log2(max(1, total) / LEAF_ROWS))))
    sample = (prints.orderBy(F.xxhash64("print")).limit(SAMPLE).select("print")
              .toArrow().column("print").to_numpy().view(np.uint64)) if depth else None
    tree = VantageTree.build(sample, depth) if depth else VantageTree(
        np.zeros(0, np.uint64), np.zeros(0, np.int64), 0)

    def route(batches):
        for batch in batches:
            values = batch.column("print").to_numpy().view(np.uint64)
            at, leaf, home = tree.visits(values, radius)
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaf), pa.array(home), pc.take(batch.column("print"), pa.array(at)),
                 pc.take(batch.column("first"), pa.array(at))], ["leaf", "home", "print", "first"])

    visits = prints.select("print", "first").mapInArrow(
        route, "leaf long, home boolean, print long, first long")
    sizes = visits.groupBy("leaf").agg(
        F.ceil(F.count_if("home") / BLOCK_ROWS).alias("stores"),
        F.ceil(F.count("*") / (8 * BLOCK_ROWS)).alias("askers"))
    # A crowded leaf is cut into blocks; every asking block meets every stored block.
    mix = F.xxhash64("print", F.lit(1))
    spread = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    placed = visits.join(sizes.where("stores > 0"), "leaf")
    asks = placed.select("leaf", F.explode(spread("stores")).alias("store"),
                         F.pmod(mix, "askers").alias("asker"), F.lit(False).alias("stored"),
                         "print", "first")
    stores = placed.where("home").select(
        "leaf", F.pmod(mix, "stores").alias("store"), F.explode(spread("askers")).alias("asker"),
        F.lit(True).alias("stored"), "print", "first")

    def search(group: pa.Table) -> pa.Table:
        stored = group.column("stored").to_numpy()
        values = group.column("print").to_numpy().view(np.uint64)
        first = group.column("first").to_numpy()
        here, asking = np.flatnonzero(stored), np.flatnonzero(~stored)
        # The same fingerprint may be here twice, stored and asking: one position for both.
        place = np.unique(values, return_inverse=True)[1]
        forest, found = Forest(len(values)), []
        for s, a in close_pairs(values[here], values[asking], radius):
            s, a = here[s], asking[a]
            s, a = s[place[s] != place[a]], a[place[s] != place[a]]
            new = forest.spanning(place[s], place[a])
            found.append(np.stack([first[s[new]], first[a[new]]]))
        links = np.hstack(found) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": links[0], "b": links[1]})

    return (stores.unionByName(asks).groupBy("leaf", "store", "asker")
            .applyInArrow(search, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, width: int, radius: int) -> DataFrame:
    """``(doc_id, print, component_id)`` per document: its fingerprint and the smallest id
    that links of at most ``radius`` differing bits reach, itself included."""
    folder = new_work_dir(docs.sparkSession, "simhash")
    marked = materialize(docs.select("doc_id", fingerprint(F.col("text"), width).alias("print")),
                         f"{folder}/prints")
    firsts = materialize(marked.groupBy("print").agg(F.min("doc_id").alias("first")),
                         f"{folder}/firsts")
    known = firsts.where("first is not null")
    named = connected_components(link_fingerprints(known, radius))
    groups = (firsts.join(named, firsts["first"] == named["node"], "left")
              .select("print", F.coalesce("component", "first").alias("component_id")))
    return marked.join(groups, "print").select("doc_id", "print", "component_id")


def one_per_group(docs: DataFrame, width: int, radius: int) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: its smallest id.

    Of rows that repeat this id one stays. A row without an id stays if no row with one has its
    fingerprint, and then once."""
    found = materialize(near_duplicates(docs, width, radius),
                        new_work_dir(docs.sparkSession, "simhash") + "/groups")
    kept = (found.where("doc_id = component_id").groupBy(F.col("doc_id").alias("kept_id"))
            .agg(F.count("*").alias("kept_rows")))
    single, repeated = kept.where("kept_rows = 1"), kept.where("kept_rows > 1")
    left = docs.join(single, docs["doc_id"] == single["kept_id"], "left_semi")
    # Whole texts are grouped only where ids do repeat.
    if not repeated.isEmpty():
        left = left.unionByName(docs.join(repeated, docs["doc_id"] == repeated["kept_id"], "left_semi")
                                .dropDuplicates(["doc_id"]))
    alone = found.where("doc_id IS NULL AND component_id IS NULL").select(
        F.col("print").alias("alone_print")).distinct()
    if not alone.isEmpty():
        marked = docs.where("doc_id IS NULL").select(
            F.struct(*docs.columns).alias("row"), fingerprint(F.col("text"), width).alias("row_print"))
        left = left.unionByName(marked.join(alone, F.col("row_print") == F.col("alone_print"), "left_semi")
                                .dropDuplicates(["row_print"]).select("row.*"))
    return left


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of three words, up to three bits."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return near_duplicates(docs, width=3, radius=3).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
