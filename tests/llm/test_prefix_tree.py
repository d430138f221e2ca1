import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatledger.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int, key string"


def brute_force(conversations):
    """``conversations``: lists of (role, text) by id."""
    members = defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def subtree(node):
        yield node
        for child in children[node]:
            yield from subtree(child)

    found = []
    for node, ids in members.items():
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        below = list(subtree(node))
        found.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), sum(not children[n] for n in below),
                      sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def tree(spark, conversations):
    # Null roles and texts stand for empty ones.
    rows = [(i, t, role or None, text or None, 1, "k") for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(i, None, None, None, 1, "none") for i, turns in conversations.items() if not turns]
    random.Random(1).shuffle(rows)
    found = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA), F.col("key") != "none")
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("per_shard", [1_000_000, 1])
def test_equals_brute_force(spark, monkeypatch, per_shard):
    # Conversations of few different turns, made up for the test, so that many share their beginnings or are equal.
    monkeypatch.setattr(prefix_tree, "PER_SHARD", per_shard)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7 if per_shard == 1 else 10_000)
    rng = random.Random(3)
    turns = [("user", "é"), ("user", "hi there"), ("", ""), ("assistant", "é")]
    conversations = {i: [rng.choice(turns) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))] for i in range(-3, 250)}
    conversations |= {i: [turns[0], turns[1]] for i in range(1000, 1150)}  # over a third of all
    conversations |= {2000 + i: [turns[i % 2]] * 90 + [turns[1]] * i for i in range(5)}
    try:
        assert tree(spark, conversations) == brute_force(conversations)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_one_conversation_and_none(spark):
    assert tree(spark, {5: []}) == brute_force({5: []})
    assert tree(spark, {5: [("user", "a")]}) == brute_force({5: [("user", "a")]})
    assert tree(spark, {}) == []


def test_turns_without_a_place_come_first(spark):
    rows = spark.createDataFrame([(1, 0, "b", "x", 0, ""), (1, None, "a", "y", 0, ""), (None, 0, "c", "z", 0, "")], SCHEMA)
    nodes = {(r["conv_id"], r["depth"]): r["ends_sha256"] for r in prefix_tree.prefix_tree(rows).collect()}
    first = prefix_tree.prefix_tree(spark.createDataFrame([(1, 0, "b", "x", 0, ""), (1, None, "a", "y", 0, ""), (2, 7, "a", "y", 0, "")], SCHEMA))
    assert set(nodes) == {(1, 0), (1, 1), (1, 2)}
    assert {(r["depth"], r["n_convs"]) for r in first.collect()} == {(0, 2), (1, 2), (2, 1)}


def test_parentheses_close_where_a_stack_says():
    rng = random.Random(2)
    for size in (1, 31, 32, 33, 5000):
        text, depth = [True], 1
        while len(text) < size or depth:
            opens = len(text) < size and (depth == 1 or rng.random() < 0.55)
            text.append(opens)
            depth += 1 if opens else -1
        stack, close = [], {}
        for i, opens in enumerate(text):
            if opens:
                stack.append(i)
            else:
                close[stack.pop()] = i
        at = np.array(sorted(close))
        assert prefix_tree.Parentheses(np.array(text)).close(at).tolist() == [close[i] for i in at.tolist()]
