"""Vector codes and hard negatives against plain versions on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from menulytics.llm.hard_negatives import bit_planes, inner_products, mine_hard_negatives, subset_sums
from menulytics.llm.vector_codes import encode_vectors, nearest_entries

SCHEMA = "id long, v array<float>, label int, slot string, code string, error string"


def _rows() -> list[tuple]:
    """Vectors of 16 components with ties, copies, large values and every kind of gap."""
    rng = random.Random(3)
    rows = [[i, [rng.uniform(-1, 1) for _ in range(16)], rng.randrange(3)] for i in range(400)]
    for i in range(100, 160):
        rows[i][1] = rows[7][1]
    rows[20][1] = None
    rows[21][1] = [None] + [0.5] * 15
    rows[22][1] = [math.nan] + [0.5] * 15
    rows[23][1] = [math.inf] + [0.5] * 15
    rows[24][1] = [0.25] * 3
    rows[25][1] = [300.0, -300.0] + [0.0] * 14
    rows[26][1] = []
    rows[27][2] = rows[30][2] = None
    return [(*r, "x", "y", "z") for r in rows]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(5)


def _whole(scale: int) -> dict[int, tuple[list[int], int | None]]:
    """What a vector's numbers are, by id; float32 first, as the column stores them."""
    out = {}
    for i, v, label, *_ in _rows():
        if v is not None and len(v) == 16 and all(x is not None and math.isfinite(x) for x in v):
            out[i] = [math.floor(scale * float(np.float32(x))) for x in v], label
    return out


def test_nearest_entries_equal_a_full_search():
    rng = np.random.default_rng(1)
    for spread in (2, 1000):
        parts, entries = rng.integers(-spread, spread, (500, 4)), rng.integers(-spread, spread, (60, 4))
        distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        nearest, best = nearest_entries(parts, entries)
        assert (nearest == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_codes_equal_a_plain_version(vectors):
    kept = _whole(1024)
    books = [[kept[i][0][p * 4 : p * 4 + 4] for i in sorted(kept)[:20]] for p in range(4)]

    def nearest(p: int, part: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p]))

    for step in range(5):
        found = {i: [nearest(p, v[p * 4 : p * 4 + 4]) for p in range(4)] for i, (v, _) in kept.items()}
        for p in range(4 if step < 4 else 0):
            for k in range(20):
                parts = [kept[i][0][p * 4 : p * 4 + 4] for i, f in found.items() if f[p][1] == k]
                books[p][k] = [sum(c) // len(parts) for c in zip(*parts)] or books[p][k]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    error = {i: sum(d for d, _ in f) for i, f in found.items()}
    expected = {
        (i, "".join(f"{k:02x}" for _, k in f), error[i], sum(error[j] for j in kept if kept[j][1] == kept[i][1]), digest)
        for i, f in found.items()
    }
    rows = encode_vectors(vectors, "id", "v", "label", entries=20).collect()
    assert len(rows) == len(kept) and set(map(tuple, rows)) == expected


def test_lookups_give_inner_products():
    rng = np.random.default_rng(2)
    for spread, size in ((1, 3), (300, 16), (1 << 20, 17)):
        a, b = rng.integers(-spread, spread + 1, (70, size)), rng.integers(-spread, spread + 1, (90, size))
        assert (inner_products(bit_planes(b), subset_sums(a)) == b @ a.T).all()
    assert (inner_products(bit_planes(np.zeros((2, 8), np.int64)), subset_sums(np.ones((3, 8), np.int64))) == 0).all()


@pytest.mark.parametrize("block_anchors", [5, 1000])
def test_hard_negatives_equal_a_plain_version(vectors, block_anchors):
    kept = {i: x for i, x in _whole(256).items() if x[1] is not None}
    expected = set()
    for a in (i for i in kept if i % 20 == 7):
        vector, label = kept[a]
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (v, _) in kept.items())
        for s, p in [(-s, i) for s, i in ranked if i != a and kept[i][1] == label][:5]:
            near = [(i, -t) for t, i in ranked if kept[i][1] != label and 80 * s <= -100 * t <= 100 * s]
            expected |= {(a, p, rank, i, s, t) for rank, (i, t) in enumerate(near[:5], 1)}
    found = mine_hard_negatives(vectors, F.col("id") % 20 == 7, "id", "v", "label", block_anchors=block_anchors)
    rows = found.collect()
    assert len(expected) > 100 and len(rows) == len(expected) and set(map(tuple, rows)) == expected


def test_tables_without_vectors_give_empty_results(vectors):
    for none in (vectors.limit(0), vectors.where("v is null")):
        assert encode_vectors(none, "id", "v", "label").count() == 0
        assert mine_hard_negatives(none, F.lit(True), "id", "v", "label").count() == 0


def test_repeated_rows_each_get_a_code(vectors):
    twice = vectors.union(vectors)
    codes = encode_vectors(twice, "id", "v", "label")
    assert codes.count() == 2 * len(_whole(1))
    assert codes.groupBy("id").agg(F.count_distinct("code").alias("n")).where("n > 1").count() == 0
    mined = mine_hard_negatives(twice, F.col("id") == 7, "id", "v", "label")
    assert {r["rank"] for r in mined.collect()} <= {1, 2, 3, 4, 5}
