"""The backoff model against a plain one, over made-up texts."""

import random
from collections import Counter, defaultdict
from math import log10

import pytest
from pyspark.sql import functions as F

from chatledger.llm import katz


@pytest.mark.parametrize("n", [3, 400])
def test_scores_match_a_plain_model(spark, n, monkeypatch):
    monkeypatch.setattr(katz, "PER_CHUNK", 2000)
    draw = random.Random(n)
    vocabulary = ["".join(draw.choices("abcé", k=draw.randint(1, 5))) for _ in range(150)]
    weights = [1 / (i + 1) for i in range(150)]
    rows = [(i, " \n".join(draw.choices(vocabulary, weights, k=draw.choice([0, 1, 30, 200])))) for i in range(n)] + [(-5, None), (None, "A b É"), (-5, "new words here")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, words string").repartition(3)
    out = lambda i: i is not None and i % 5 == 0
    texts = [(i, [w for w in "".join(c.lower() if c < "\x7f" else c for c in t or "").split()] + [None]) for i, t in rows]
    single, pair = Counter(), defaultdict(Counter)
    for i, words in texts:
        if not out(i):
            single.update(words)
            for a, b in zip([None, *words], words):
                pair[a][b] += 1
    total = sum(single.values())
    base = lambda w: (single[w] + 0.1) / (total + 0.1 * (len(single) + 1))
    of_counts = Counter(c for after in pair.values() for c in after.values())
    discount = katz.discounts([0, *(of_counts[r] for r in range(1, 7))])
    assert all(0 < d < 1 for d in discount)

    def likely(a, b):
        after = pair.get(a)
        if not after:
            return base(b)
        kept = {w: c * discount[c - 1] if c <= 5 else c for w, c in after.items()}
        whole = sum(after.values()) + (sum(after.values()) - sum(kept.values()) < 1e-9)
        if b in kept:
            return kept[b] / whole
        return (1 - sum(kept.values()) / whole) / (1 - sum(map(base, after))) * base(b)

    for a in [None, *vocabulary[:20]]:  # one unknown word stands for all
        assert sum(likely(a, b) for b in [*single, "unknown"]) == pytest.approx(1)
    found = katz.score_texts(docs, F.col("doc_id") % 5 == 0).collect()
    expected = [(i, out(i), len(w), sum(x in single for x in w), total, sum(log10(base(x)) for x in w), sum(log10(likely(a, b)) for a, b in zip([None, *w], w))) for i, w in texts]
    key = lambda r: (str(r[0]), r[2], round(r[5], 6))
    for ours, plain in zip(sorted(found, key=key), sorted(expected, key=key), strict=True):
        assert tuple(ours)[:5] == plain[:5] and tuple(ours)[5:] == pytest.approx(plain[5:])


def test_no_documents(spark):
    assert katz.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0
