"""Vector codes against a plain version in which every vector meets every entry."""

import hashlib
import math
import random

import numpy as np

from akinita.llm import codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def plain(rows):
    kept = sorted((i, e, label) for i, e, label, *_ in rows
                  if e and all(x is not None and math.isfinite(x) for x in e))
    values = np.floor(np.array([np.float32(e) for _, e, _ in kept], np.float64) * 256).astype(int)
    parts = values.reshape(len(kept), 16, -1).transpose(1, 0, 2)
    books = parts[:, :64].copy()

    def assign():
        squares = ((parts[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        return squares.argmin(axis=2), squares.min(axis=2).sum(axis=0).tolist()

    for _ in range(2):
        best, _ = assign()
        for part, entry in np.ndindex(books.shape[:2]):
            own = parts[part][best[part] == entry]
            if len(own):
                books[part, entry] = own.sum(axis=0) // len(own)
    best, error = assign()
    total = {}
    for (_, _, label), e in zip(kept, error):
        total[label] = total.get(label, 0) + e
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted((i, best[:, k].astype(np.uint8).tobytes().hex(), error[k], total[label], digest)
                  for k, (i, _, label) in enumerate(kept))


def coded(spark, rows, tmp_path):
    path = str(tmp_path / "embeddings.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return sorted(map(tuple, codes.corpus_vector_codes(spark, str(tmp_path)).collect()))


def made_up(n, width, seed=5):
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 0.4) for _ in range(width)] for _ in range(9)]
    return [(7 * i, [x + pick.gauss(0, 0.03) for x in pick.choice(centres)],
             pick.choice([None, 1, 2]), "x", "y") for i in range(n)]


def test_codes_equal_the_plain_version(spark, tmp_path):
    rows = made_up(700, 32)
    odd = [None, [], [float("nan")] * 32, [1.0] * 31 + [None], [float("-inf")] + [0.0] * 31]
    rows += [(10_000 + i, e, 1, "x", "y") for i, e in enumerate(odd)]
    rows += [(20_000 + i, [0.25] * 32, 3, "x", "y") for i in range(300)]  # copies of one vector
    rows += [(30_000, [0.0] * 32, None, "x", "y"), (30_001, [-60000.0, 60000.0] * 16, 4, "x", "y")]
    assert coded(spark, rows, tmp_path) == plain(rows)


def test_few_vectors(spark, tmp_path):
    rows = made_up(5, 16)
    assert coded(spark, rows, tmp_path) == plain(rows)


def test_no_vectors(spark, tmp_path):
    assert coded(spark, [(1, None, 1, "x", "y")], tmp_path) == []


def test_hilbert_neighbours():
    """Along the curve, every point of a full grid lies next to the one before it."""
    for axes, side in ((2, 16), (3, 8)):
        grid = np.stack(np.meshgrid(*[np.arange(side)] * axes), axis=-1).reshape(-1, axes)
        keys = codes.hilbert_keys(grid)
        assert len(set(keys.tolist())) == len(grid)
        steps = np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1)
        assert (steps == 1).all()


def test_short_lists_keep_the_nearest_entries():
    pick = np.random.default_rng(3)
    book = pick.integers(-50, 50, (64, 4))
    points = pick.integers(-5, 6, (200, 4)) + np.array([20, -20, 0, 5])
    fits = codes.short_lists(points.min(axis=0)[None], points.max(axis=0)[None], book)[0]
    assert fits.sum() < 64
    assert fits[codes.nearest(points, book)[0]].all()
