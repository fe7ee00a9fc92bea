"""Exact search and hard negatives against brute force, on small vectors made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinesketch.llm import exact_search, hard_negatives, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score string, part string"
RNG = np.random.default_rng(3)
VECTORS = {k: [float(np.float32(x)) for x in RNG.normal(size=6)] for k in range(90)}
VECTORS |= {100 + k: VECTORS[k % 7] for k in range(40)}  # ties
VECTORS |= {200: [0.5, 0.25], 201: [], 202: [0.0] * 6}
ODD = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]


def numbers(vector, scale):
    row = [math.floor(x * scale) for x in vector]
    return row + [0] * (6 - len(row))


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [(k, v, k % 3, "x", None) for k, v in VECTORS.items()]
    odd = [(300 + k, v, 1, None, None) for k, v in enumerate(ODD)]
    return spark.createDataFrame([*rows, *rows[:5], *odd, (None, [1.0] * 6, 1, None, None)], SCHEMA).cache()


@pytest.fixture(params=[8192, 16])
def block_rows(request, monkeypatch):
    for name in ("ASKING_ROWS", "HELD_ROWS"):
        monkeypatch.setattr(whole_vectors, name, request.param)
    monkeypatch.setattr(whole_vectors, "FAN_IN", 3)


def ranked(scores):
    return sorted(scores, key=lambda pair: (-pair[0], pair[1]))


def scores_of(anchor, scale):
    own = numbers(VECTORS[anchor], scale)
    return [(sum(x * y for x, y in zip(own, numbers(v, scale))), k) for k, v in VECTORS.items() if k != anchor]


def test_search_matches_brute_force(vectors, block_rows):
    got = exact_search.search(vectors, F.col("vec_id") % 10 == 0, top=7).collect()
    want = {(q, i + 1, k, s) for q in VECTORS if q % 10 == 0 for i, (s, k) in enumerate(ranked(scores_of(q, 1024))[:7])}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_hard_negatives_match_brute_force(vectors, block_rows):
    got = hard_negatives.mine_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    want = set()
    for a in (k for k in VECTORS if k % 10 == 0):
        scores = scores_of(a, 256)
        for best, p in ranked([s for s in scores if s[1] % 3 == a % 3])[:5]:
            near = [s for s in scores if s[1] % 3 != a % 3 and 30 * best <= 100 * s[0] <= 90 * best]
            want |= {(a, p, i + 1, k, best, s) for i, (s, k) in enumerate(ranked(near)[:10])}
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)


def test_empty_tables_give_no_rows(vectors):
    none = vectors.limit(0)
    assert exact_search.search(none, F.lit(True)).count() == 0
    assert hard_negatives.mine_negatives(none, F.lit(True)).count() == 0
    assert exact_search.search(vectors.where("vec_id = 1"), F.lit(True)).count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 1), (65, 70, 129), (200, 64, 333), (33, 33, 33)])
def test_strassen_is_exact(shape):
    m, k, n = shape
    for top in (300, 2**30):
        a, b = RNG.integers(-top, top, (m, k)), RNG.integers(-top, top, (k, n))
        assert (hard_negatives.strassen(a, b) == a @ b).all()
