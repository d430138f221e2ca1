"""Exact and near copies against plain Python over small, made-up rows."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from chatledger.llm import exact_dedup, golomb, simhash

SCHEMA = "doc_id long, text string, source string, row string, document string, print string"


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with copies, case changes, small edits, nulls, repeated rows and ids, and clashing column names."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(300)]
    rows = []
    for i in range(120):
        text = " ".join(draw.choices(words, k=draw.choice([0, 1, 2, 60, 400])))
        rows += [(i * 10, text), (i * 10 + 1, text.upper().replace("É", "é")), (i * 10 + 2, text + " end")][: draw.randint(1, 3)]
    rows += [(7001, None), (7002, ""), (7003, " \t\n"), (7004, "ÄB"), (7005, "äb"), (7006, "Äb"), (None, "no id"), (None, "no id"), (7007, "twice"), (7007, "twice")]
    rows += [(8000 + i, "the same old line of text") for i in range(200)]
    return [(i, t, "s", "r", "d", "p") for i, t in rows], spark.createDataFrame([(i, t, "s", "r", "d", "p") for i, t in rows], SCHEMA).repartition(5)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_golomb_codes_round_trip():
    draw = np.random.default_rng(1)
    for n, width in ((0, 10), (1, 1), (1, 62), (5, 3), (1000, 20), (3000, 62)):
        numbers = np.unique(draw.integers(0, 1 << width, n))
        assert (golomb.decode(golomb.encode(numbers, width), len(numbers), width) == numbers).all()


def test_exact_copies_match_a_dictionary(docs):
    rows, frame = docs
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(lower(text), []).append(-1 if i is None else i)
    found = exact_dedup.exact_copies(frame).collect()
    expected = sorted((-1 if i is None else i, max(groups[lower(t)]), len(groups[lower(t)]), hashlib.sha256(lower(t).encode()).hexdigest()) for i, t, *_ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, -1 if r.keep_id is None else r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_rows_without_copies_keep_their_columns(docs):
    rows, frame = docs
    left = exact_dedup.without_copies(frame)
    assert left.columns == frame.columns
    texts = [lower(r.text) for r in left.collect()]
    assert sorted(texts) == sorted({lower(t) for _, t, *_ in rows})


def slow_simhash(text, k=3):
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in lower(text)).split(" ") if w]
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(docs):
    rows, frame = docs
    prints = [slow_simhash(t) for _, t, *_ in rows]
    component = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and component[a] != component[b]:
                old, new = component[a], component[b]
                component = [new if c == old else c for c in component]
    least = {c: min((r[0] for r, d in zip(rows, component) if d == c and r[0] is not None), default=None) for c in component}
    found = simhash.near_copies(frame).collect()
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in found), key=str) == sorted(
        ((r[0], f"{p:016x}", least[c]) for r, p, c in zip(rows, prints, component)), key=str)
    assert sum(r.kept for r in found) == len(set(component))


@pytest.mark.parametrize("reach", [3, 5])
def test_vantage_point_trees_lose_no_link(reach):
    draw = np.random.default_rng(2)
    prints = draw.integers(0, 1 << 63, 6000, dtype=np.uint64)
    near = prints[:2000] ^ (np.uint64(1) << draw.integers(0, 64, 2000, dtype=np.uint64)) ^ (np.uint64(1) << draw.integers(0, 64, 2000, dtype=np.uint64))
    ball = prints[0] ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))[:, None] ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))
    every = np.unique(np.concatenate([prints, near, ball.ravel()]))
    trees = simhash.plant(every[::3], 200_000, reach)
    assert len(trees) > 10

    def components(pairs):
        up = {}
        def top(x):
            while up.get(x, x) != x:
                x = up[x]
            return x
        for a, b in pairs:
            a, b = sorted((top(int(a)), top(int(b))))
            up[b] = a
        return {int(x): top(int(x)) for x in every}

    found = np.concatenate([simhash.links(own, trees[shard], reach) for shard, own in simhash.deal(trees, every)])
    brute = [(x, y) for x in every for y in every[np.bitwise_count(every ^ x) <= reach]]
    assert components(found) == components(brute)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_copies(empty).count() == 0
    assert simhash.near_copies(empty).count() == 0
