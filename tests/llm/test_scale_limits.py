"""Inputs at the edge of number ranges, and results that must not grow with the number of tasks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatledger.llm import katz, nearest, simhash


@pytest.mark.parametrize("size", [1e-30, 1e20, 1e150])
def test_neighbours_of_very_long_and_short_vectors(spark, size):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(80, 16)) * np.where(np.arange(80) % 4 == 0, size, 1)[:, None]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    found = nearest.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int"), F.col("vec_id") % 20 == 0, 5)
    got = {}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    scores = (vectors[::20, None] * vectors).sum(axis=2)
    for query, own in zip(range(0, 80, 20), scores):
        order = [i for i in np.argsort(-own, kind="stable").tolist() if i != query]
        assert got[query] == order[:5]


def test_the_sample_of_fingerprints_does_not_grow_with_the_tasks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SAMPLE", 500)
    seen = []
    plant = simhash.plant
    monkeypatch.setattr(simhash, "plant", lambda sample, *rest: seen.append(len(sample)) or plant(sample, *rest))
    prints = spark.range(20_000).select(F.xxhash64("id").alias("print"))
    for parts in (2, 64):
        simhash.linked_fingerprints(prints.repartition(parts), 3)
    assert seen[0] == seen[1] and 350 < seen[0] < 650


def test_too_many_words_are_refused(spark, monkeypatch):
    # As if each part of the model owned so many words that two of them no longer fit in 64 bits.
    counted = katz._count_words
    monkeypatch.setattr(katz, "_count_words", lambda asked: counted(asked).assign(size=1 << 28))
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    with pytest.raises(ValueError, match="distinct words"):
        katz.score_texts(docs, F.lit(False))
