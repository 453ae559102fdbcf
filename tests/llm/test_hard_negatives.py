"""Hard negatives against a plain search over all pairs, on made-up vectors with ties and odd rows."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as mining


def plain(rows, is_anchor, positives=5, negatives=10):
    usable = []
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable.append((i, [math.floor(256 * x) for x in vector], label))
    out = []
    for i, vector, label in usable:
        if is_anchor(i):
            scored = sorted((-sum(x * y for x, y in zip(vector, v)), j, other) for j, v, other in usable if j != i)
            for p, j, _ in [s for s in scored if s[2] == label][:positives]:
                fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
                out += [(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    vector = lambda n=6: [rng.choice([-0.5, -0.1, 0.0, 0.2, 0.25, 0.7]) for _ in range(n)]
    common = vector()
    made = [(i, common if i % 3 == 0 else vector(), rng.randrange(4)) for i in range(600)]
    nan, inf = float("nan"), float("inf")
    odd = [(None, vector(), 1), (601, None, 1), (602, vector(), None), (603, [0.5, None, 0.1], 1), (604, [nan] * 6, 1), (605, [inf] * 6, 2),
           (606, [], 1), (607, vector(3), 2), (608, vector(9), 1), (610, vector(), 77), (611, vector(), 2), (611, vector(), 2)]
    return made + odd


def test_equals_a_search_over_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(mining, "CHUNK_VALUES", 25 * mining.HEAP_VALUES)
    monkeypatch.setattr(mining, "BATCH_VALUES", 100)
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, label int, slot int, score string")
    got = mining.hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows, lambda i: i % 10 == 0)


def test_no_anchors_no_rows(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert mining.hard_negatives(table, F.col("vec_id") < 0).count() == 0
    assert mining.hard_negatives(table.limit(0), F.col("vec_id") > 0).count() == 0
    assert mining.hard_negatives(table.where("vec_id in (601, 604, 605, 610)"), F.col("vec_id") > 0).count() == 0


@pytest.mark.parametrize("m,k,n,most", [(1, 1, 1, 9), (40, 64, 70, 3000), (129, 67, 131, 1 << 26), (65, 0, 40, 5), (200, 130, 90, 1 << 20)])
def test_products_are_exact(m, k, n, most):
    rng = np.random.default_rng(m)
    a, b = rng.integers(-most, most, (m, k)), rng.integers(-most, most, (k, n))
    assert (mining.multiply(a, b) == a @ b).all()


def test_heaps_keep_the_best():
    rng = random.Random(5)
    heaps, seen = mining.Heaps(4, 3), [[] for _ in range(4)]
    for _ in range(40):
        new = [(rng.randrange(3), rng.randrange(8), rng.randrange(1000)) for _ in range(rng.randrange(6))]
        heaps.push(*np.array(new, np.int64).reshape(-1, 3).T)
        for slot, score, i in new:
            seen[slot].append((-score, i))
    got = [[] for _ in range(4)]
    for row in heaps.rows().to_pylist():
        got[row["slot"]].append((-row["score"], row["id"]))
    assert got == [sorted(s)[:3] for s in seen]


def test_whole_vectors_of_a_slice():
    vectors = pa.array([[9.0], [0.5, -0.001], None, [1e30], [0.25]]).slice(1)
    values, usable = mining.whole_vectors(vectors, 256)
    assert usable.tolist() == [True, False, False, True] and values.tolist() == [[128, -1], [0, 0], [0, 0], [64, 0]]
