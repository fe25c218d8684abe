"""Largest products against the products of all pairs."""

import math
import random

import numpy as np
import pytest

from reelsense.llm import top_products as tp

SHAPE = "vec_id long, embedding array<float>, score int, id string"


def brute_force(rows, queries, k=5):
    held = {(i, tuple(math.floor(256 * float(np.float32(x))) for x in v)) for i, v in rows
            if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for query, vector in (r for r in held if r[0] in queries):
        scores = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i) for i, v in held if i != query and len(v) == len(vector))
        out |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return out


def vectors(scaled):
    rng = random.Random(4)
    centers = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = []
    for i in range(400):
        length = math.exp(rng.gauss(0, 1)) if scaled else 1.0
        v = [x + rng.gauss(0, 0.3) for x in centers[i % 6]]
        size = math.sqrt(sum(x * x for x in v))
        rows.append((i, [length * x / size for x in v]))
    odd = [(500, None), (501, []), (502, [1.0, None] * 4), (503, [float("nan")] * 8), (504, [float("inf")] * 8), (None, [0.5] * 8),
           (505, [0.0] * 8), (506, [0.1, 0.2]), (550, [0.3, 0.2]), (600, rows[3][1]), (601, rows[3][1]), rows[3]]
    return rows + odd


@pytest.mark.parametrize("scaled", [True, False])
def test_equals_brute_force(spark, monkeypatch, scaled):
    monkeypatch.setattr(tp, "BLOCK", 60)
    monkeypatch.setattr(tp, "SEEDS", 100)
    rows = vectors(scaled)
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], SHAPE)
    found = tp.top_products(spark, table, table.where("vec_id % 10 == 0"))
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in found.collect()} == brute_force(rows, set(range(0, 700, 10)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SHAPE)
    assert tp.top_products(spark, none, none).count() == 0


def test_large_components_take_part(spark):
    """Lengths and products beyond the range of a long."""
    rows = [(0, [2e7, 1.0]), (50, [2e7, 2e7]), (1, [1.0, 3.0]), (2, [-1e30, 0.0]), (3, [3e7, 1.0])]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], SHAPE)
    whole = {i: [max(-2**63, math.floor(256 * float(np.float32(x)))) for x in v] for i, v in rows}
    expected = set()
    for query in (0, 50):
        scores = {i: min(max(sum(a * b for a, b in zip(whole[query], v, strict=True)), -2**63), 2**63 - 1) for i, v in whole.items() if i != query}
        expected |= {(query, rank, i, scores[i]) for rank, i in enumerate(sorted(scores, key=lambda i: (-scores[i], i)), 1)}
    assert {tuple(r) for r in tp.top_products(spark, table, table.where("vec_id % 50 = 0")).collect()} == expected
