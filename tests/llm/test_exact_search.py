import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatledger.llm import exact_search

SCHEMA = "vec_id long, embedding array<double>, label int, size int, score int"


def brute_force(rows, k, steps=64):
    vectors = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x * steps) for x in v):
            vectors[i] = min(vectors.get(i, v), v)
    whole = {i: [math.floor(steps * x) for x in v] for i, v in vectors.items()}
    found = []
    for q, own in whole.items():
        if q % 20 == 0:
            scores = sorted((-max(-(2**63), min(2**63 - 1, sum(map(int.__mul__, own, v)))), i) for i, v in whole.items() if i != q and len(v) == len(own))
            found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def search(spark, rows, k, parts=2):
    vectors = spark.createDataFrame([(i, v, 1, 2, 3) for i, v in rows], SCHEMA).repartition(parts)
    return sorted(map(tuple, exact_search.top_products(vectors, F.col("vec_id") % 20 == 0, k).collect()))


@pytest.mark.parametrize("alike", [0.02, 1.0])
def test_equals_brute_force(spark, monkeypatch, alike):
    monkeypatch.setattr(exact_search, "PER_BLOCK", 300)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + alike * rng.normal(size=12)).tolist()) for i in range(900)]
    assert search(spark, rows, 5) == brute_force(rows, 5)


def test_odd_vectors(spark):
    rng = np.random.default_rng(6)
    rows = [(i, np.round(rng.normal(size=3), 1).tolist()) for i in range(60)]
    rows += [(i, [0.5, 0.5, 0.5]) for i in range(100, 140)]  # equal vectors: ties
    rows += [(200, [0.0, 0.0, 0.0]), (220, None), (240, [1.0, None, 0.0]), (260, [float("nan"), 0.0, 0.0]), (280, [float("inf"), 0.0, 0.0]), (None, [1.0, 1.0, 1.0]),
             (300, [1e20, -1e20, 3.0]), (301, [1e20, 1e20, 2.0]), (302, [3e7, 1e8, 2.0]), (320, [1e300, 1.0, 1.0]), (321, [1e308, 1.0, 1.0]),
             (340, [1.0, 2.0]), (341, [1.0, 3.0]), (360, [1.0]), (380, []), (381, []), (0, [9.0, 9.0, 9.0]), (20, [-9.0, 9.0, 9.0])]
    assert search(spark, rows, 20) == brute_force(rows, 20)


def test_no_vectors(spark):
    assert search(spark, [], 3) == []


def test_no_vector_scores_above_its_bound():
    rng = np.random.default_rng(7)
    vectors, queries = np.floor(64 * rng.normal(size=(500, 8))), np.floor(64 * rng.normal(size=(40, 8)))
    top = np.square(vectors).sum(axis=1).max()
    level = exact_search.levelled(vectors, top)
    pivots = level[exact_search.choose_pivots(level, 16)]
    to_pivots = exact_search.distances(exact_search.levelled(queries, 0), pivots)
    bounds = exact_search.highest_scores(to_pivots, exact_search.distances(pivots, level), np.square(queries).sum(axis=1), top)
    assert (bounds >= queries @ vectors.T).all()
    assert (bounds < np.sqrt(top) * np.linalg.norm(queries, axis=1)[:, None]).mean() > 0.5  # and most say more than the lengths do
