import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import regex

from chatledger.operators import clusters

SCHEMA = "uuid string, direction string, masked_from_addr string, content string"


def brute_force(rows):
    """Every two texts compared; ``rows`` are (uuid, direction, user, content)."""
    texts = defaultdict(list)
    for uuid, direction, user, content in rows:
        if direction == "inbound" and content is not None:
            texts[content].append((uuid, user))
    words = {t: frozenset(w for w in regex.split(r"[^\p{L}\p{M}\p{N}_]+", t.lower()) if w) for t in texts}
    by_words = defaultdict(list)
    for text, own in words.items():
        if own:
            by_words[own].append(text)
    sets, cluster = list(by_words), {s: s for s in by_words}

    def root(s):
        while cluster[s] != s:
            s = cluster[s]
        return s

    for i, a in enumerate(sets):
        for b in sets[:i]:
            if 5 * len(a & b) >= 4 * len(a | b):
                cluster[root(a)] = root(b)
    members = defaultdict(list)
    for s in sets:
        members[root(s)] += by_words[s]
    found = []
    for own in members.values():
        most = min(own, key=lambda t: (-len({u for u, _ in texts[t]}), t))
        found.append((most, len(own), len({u for t in own for u, _ in texts[t]}), len({p for t in own for _, p in texts[t] if p is not None})))
    return Counter(found)


def found(spark, rows):
    return Counter(map(tuple, clusters.recurring_questions(spark.createDataFrame(rows, SCHEMA)).collect()))


def test_worked_example(spark):
    rows = [("1", "inbound", "u", "When is my next visit?"), ("2", "inbound", "v", "when is my next VISIT"), ("3", "inbound", "v", "when is my next visit"),
            ("3", "inbound", "v", "when is my next visit"), ("4", "inbound", None, "visit next my is when when"), ("5", "inbound", "w", "when is my next visit please"),
            ("6", "inbound", "w", "please when is my next visit doctor"),  # 6 of 7 words in common with the one before, 5 of 7 with the others
            ("7", "outbound", "w", "when is my next visit"), ("8", "inbound", "w", "thanks"), ("9", "inbound", "w", "?!"), ("10", "inbound", "w", None)]
    assert found(spark, rows) == {("When is my next visit?", 6, 6, 3): 1, ("thanks", 1, 1, 1): 1}


@pytest.mark.parametrize("per_piece", [2_000, 5])
def test_equals_brute_force_where_few_words_make_many_texts(spark, monkeypatch, per_piece):
    monkeypatch.setattr(clusters, "PER_PIECE", per_piece)
    monkeypatch.setattr(clusters, "COMMON", 10)
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(40)]
    rows = []
    for i in range(600):
        # Every text has the word "the", and a third are one text with another number.
        own = ["the"] + (["my", "baby", "is", "now", "days", "old", "and", "well", str(i)] if i % 3 == 0 else rng.choices(vocabulary[: 4 + i % 30], k=rng.randint(0, 14)))
        rows.append((str(i % 550), "inbound", f"u{i % 17}", " ".join(own)))
    assert found(spark, rows) == brute_force(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_brute_force_on_tables(spark, data_root, folder):
    columns = ["uuid", "direction", "masked_from_addr", "content"]
    rows = [tuple(r[c] for c in columns) for r in pq.read_table(os.path.join(data_root, folder, "raw_messages.parquet"), columns=columns).to_pylist()]
    assert found(spark, rows) == brute_force(rows)
