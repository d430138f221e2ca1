import re
from collections import Counter
from itertools import product

import pytest

from chatledger.llm import divergence

# Made up for the test: three sources that share some words, with a null in each column, and odd characters.
ROWS = [
    ("the cat SAT on the mat", "en", "a"), ("the dog sat", "en", "a"), ("The cat and the dog", "en", "b"), ("é-cat É_dog cat\x00cat", "en", "b"),
    ("mat mat the", "en", None), ("dog cat the the", "en", "c"), ("", "en", "empty"), (None, "en", "empty"), ("12 34 !?", "en", "empty"),
    ("uno dos", "es", "a"), ("tres", "es", "b"), (None, None, None), ("the cat", None, "a"), ("the cat", None, "b"), ("the", None, "b"),
    ("sat sat sat dog é é", "en", "c"), ("mat é cat", "en", "c"), ("mat É", "en", "b"), ("the cat SAT on the mat", "en", "a"),
]


def brute_force(rows):
    rows = [(text or "", lang or "", source or "") for text, lang, source in rows]
    found = []
    for lang in {r[1] for r in rows}:
        texts = [(s, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))) for t, l, s in rows if l == lang]
        in_docs = Counter(w for _, ws in texts for w in set(ws))
        kept = [w for w, n in in_docs.items() if n >= 3]
        counts = {s: Counter(w for o, ws in texts if o == s for w in ws if w in kept) for s, _ in texts}
        whole = sum(counts.values(), Counter())

        def weight(own, term):
            return 1 + 10**9 * (own[term] + 1) // (own.total() + len(kept))

        for source, own in counts.items():
            pairs = [(-sum((weight(own, t) - weight(other, t)) ** 2 // weight(other, t) for t in kept), s.encode()) for s, other in counts.items() if s != source]
            more = [(-((weight(own, t) - weight(whole, t)) ** 2 // weight(whole, t)), t.encode()) for t in own if weight(own, t) > weight(whole, t)]
            found += [(lang, source, part, item.decode(), -value, rank) for part, values in (("pair", pairs), ("term", more)) for rank, (value, item) in enumerate(sorted(values), 1)]
    return sorted(found)


@pytest.mark.parametrize("held", [400_000, 2])
def test_values_equal_a_count_of_every_pair(spark, monkeypatch, held):
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    monkeypatch.setattr(divergence, "HELD_SUMS", held)
    monkeypatch.setattr(divergence, "PIECE", 3 if held == 2 else 1 << 20)
    docs = spark.createDataFrame([(*r, 1, 2) for r in ROWS], "text string, lang string, source string, count int, value int").repartition(3)
    assert sorted(map(tuple, divergence.audit_sources(docs).collect())) == brute_force(ROWS)


def test_sources_of_many_words(spark):
    # Words with counts that grow apart, and a source that holds a third of all rows.
    rows = [(" ".join(f"w{chr(97 + (i * j) % 23)}" for j in range(i % 9 + 1)), "en", f"s{0 if i % 3 == 0 else i % 7}") for i in range(300)]
    assert sorted(map(tuple, divergence.audit_sources(spark.createDataFrame(rows, "text string, lang string, source string")).collect())) == brute_force(rows)


def test_no_rows(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_weights_are_exact_for_large_counts():
    for count, total in product((0, 10**6, 10**13 + 7), (10**13 + 9, 9 * 10**15)):
        assert divergence.weight(count, total) == 1 + 10**9 * (count + 1) // total
