"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from akinita.session import materialize, new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a`` and ``b``) but each
    component's smallest node, which is its name.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows. Path lengths halve, so a few rounds do;
    each round is written to the shared folder, which also cuts the lineage. Links with a
    null end and links of a node to itself are ignored."""
    folder = new_work_dir(links.sparkSession, "components")
    now = materialize(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        f"{folder}/0")
    state, turn = _state(now), 0
    while True:
        turn += 1
        both = now.unionByName(now.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("root"))
        up = (both.join(least, "high").where("low > high")
              .select(F.col("low").alias("high"), F.col("root").alias("low")).distinct())
        least = up.groupBy("high").agg(F.min("low").alias("root"))
        down = up.join(least, "high").select(F.explode(F.array(
            F.struct("high", F.col("root").alias("low")),
            F.struct(F.col("low").alias("high"), F.col("root").alias("low")))).alias("x"))
        now = materialize(down.select("x.*").where("high > low").distinct(), f"{folder}/{turn}")
        before, state = state, _state(now)
        if state == before:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free checksum of a link table."""
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))"),
                           F.expr("bit_xor(xxhash64(low, high))")).first())


class Forest:
    """Union-find over the positions 0..n-1 within one task."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def join(self, a: int, b: int) -> bool:
        """Link two positions; false if they were connected already."""
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)
        return a != b

    def spanning(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Indices of the links that connect something new, in order."""
        return np.array([i for i, (a, b) in enumerate(zip(left.tolist(), right.tolist()))
                         if self.join(a, b)], np.int64)
