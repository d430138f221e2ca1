"""Operators on small hand-built tables, including edge cases and a brute-force check."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from chatledger.operators import duplicates as dup
from chatledger.operators import lifecycle, pairs, quality
from chatledger.operators.components import connected_components
from chatledger.operators.ranking import rank_within_key

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)
MSG_SCHEMA = ("uuid string, direction string, masked_from_addr string, masked_addressees string, "
              "content string, inserted_at timestamp_ntz")
STATUS_SCHEMA = "message_uuid string, status string, timestamp timestamp_ntz, inserted_at timestamp_ntz"


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def messages(spark, rows):
    return spark.createDataFrame(rows, MSG_SCHEMA)


def flags_by_uuid(spark, rows):
    m = messages(spark, rows)
    ids = dup.find_repeats(m)
    flagged = dup.apply_duplicate_flag(m, ids)
    return {r.uuid: (r.is_duplicate, r.is_repeat) for r in flagged.collect()}


@pytest.mark.parametrize("times,expected", [
    ([0], [True]),
    ([0, 600], [True, False]),
    ([0, 600.5], [True, False]),
    ([0, 601], [True, True]),
    ([0, 0], [True, True]),
    ([0, 30, 30], [True, False, False]),
    ([0, 500, 1000], [True, False, False]),
])
def test_duplicate_flag_times(spark, times, expected):
    rows = [(f"u{i}", "inbound", "a", "b", "same text", at(t)) for i, t in enumerate(times)]
    got = flags_by_uuid(spark, rows)
    assert [got[f"u{i}"][0] for i in range(len(times))] == expected
    assert all(rep == (not d) for d, rep in got.values())


def test_duplicate_flag_needs_same_recipient_and_text(spark):
    rows = [
        ("x1", "inbound", "a", "b", "hello", at(0)),
        ("x2", "inbound", "a", "c", "hello", at(30)),    # other recipient
        ("x3", "inbound", "a", None, "hello", at(40)),   # NULL recipient matches nothing
        ("y1", "inbound", "a", "b", None, at(100)),      # NULL text never pairs
        ("y2", "inbound", "a", "b", None, at(130)),
    ]
    assert all(d for d, _ in flags_by_uuid(spark, rows).values())


def test_flag_applies_to_every_row_of_a_uuid_and_keeps_row_count(spark):
    rows = [
        ("u0", "outbound", "a", "b", "lesson", at(0)),
        ("u1", "outbound", "a", "b", "LESSON", at(10)),
        ("u1", "outbound", "a", "b", "LESSON", at(10)),  # repeated row
    ]
    m = messages(spark, rows)
    flagged = dup.apply_duplicate_flag(m, dup.find_repeats(m))
    assert flagged.count() == 3
    assert {(r.uuid, r.is_duplicate) for r in flagged.collect()} == {("u0", True), ("u1", False)}


def test_existing_flag_values_are_kept(spark):
    m = messages(spark, [("u0", "inbound", "a", "b", "t", at(0))]).withColumn("is_duplicate", F.lit(False))
    flagged = dup.apply_duplicate_flag(m, spark.createDataFrame([], "uuid string"))
    assert flagged.first().is_duplicate is False


def _plain_pairs(rows, keys, within, require_content=True):
    """Brute force: every ordered pair of rows satisfying the conditions."""
    idx = {"masked_from_addr": 2, "masked_addressees": 3}
    out = []
    for a in rows:
        for b in rows:
            if require_content and (a[4] is None or b[4] is None):
                continue
            if any(a[idx[k]] is None or a[idx[k]] != b[idx[k]] for k in keys):
                continue
            if a[0] == b[0] or not a[5] < b[5]:
                continue
            if int((b[5] - a[5]).total_seconds()) <= within:
                out.append((a[0], b[0], a[5], b[5]))
    return sorted(out)


def test_bucketed_join_equals_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        t = rng.choice([0, 600, 600.5, 601, 1201.999, 1202]) + rng.randrange(0, 5000) * rng.choice([0.37, 1, 61])
        rows.append((f"m{i % 350}", rng.choice(["inbound", "outbound", None]), rng.choice(["a", "b", None]),
                     rng.choice(["x", "y"]), rng.choice(["hi", "hi!", None, "ok"]), at(t)))
    m = messages(spark, rows)
    for keys, within in [(("masked_from_addr", "masked_addressees"), 600), (("masked_from_addr",), 60)]:
        got = sorted((r.uuid_1, r.uuid_2, r.time_1, r.time_2)
                     for r in pairs.candidate_pairs(m, keys, within).collect())
        assert got == _plain_pairs(rows, keys, within)
    kept = pairs.candidate_pairs(m, ("masked_from_addr",), 60, require_content=False).count()
    assert kept == len(_plain_pairs(rows, ("masked_from_addr",), 60, require_content=False))


def test_repartitioning_changes_nothing(spark):
    rows = [(f"u{i}", "inbound", "a", "b", "same", at(i * 50)) for i in range(30)]
    m = messages(spark, rows)
    one = sorted(tuple(r) for r in pairs.similar_pairs(m).collect())
    many = sorted(tuple(r) for r in pairs.similar_pairs(m.repartition(7)).collect())
    assert one == many


def test_copy_pairs_are_the_pairs_that_score_one(spark):
    """Made-up texts: equal but for case, order, repetition, punctuation at an end, or letters outside ASCII."""
    texts = ["Yes, ok", "ok yes", "ok yes yes", "ok yes!", "!", "", "?!", "\u0939\u093e\u0901", "\u0928", "ok", "okyes", None, "\u0130", "i"]
    rows = [(f"u{i % 30}", "inbound", "a", "b", texts[i % len(texts)], at(i * 7)) for i in range(150)]
    m = messages(spark, rows)
    scored = pairs.similar_pairs(m).where("similarity = 1")
    expected = sorted(tuple(r) for r in scored.collect())
    assert expected and sorted(tuple(r) for r in pairs.copy_pairs(m).collect()) == expected


def test_similar_pairs_ordering(spark):
    rows = [("a1", "inbound", "a", "b", "hello there", at(0)), ("a2", "inbound", "a", "b", "hello", at(5)),
            ("a3", "inbound", "a", "b", "hello there", at(9))]
    ordered = [r.similarity for r in pairs.most_similar_first(pairs.similar_pairs(messages(spark, rows))).collect()]
    assert ordered == sorted(ordered, reverse=True)


def statuses(spark, rows):
    return spark.createDataFrame([(m, s, at(t), at(t)) for m, s, t in rows], STATUS_SCHEMA)


@pytest.mark.parametrize("rows,out_of_order,delivered_first,dupes", [
    ([("sent", 1), ("delivered", 2), ("read", 3)], False, False, False),
    ([("delivered", 1), ("sent", 2)], True, True, False),
    ([("sent", 1), ("delivered", 1)], False, True, False),
    ([("delivered", 1)], False, True, False),
    ([("read", 1), ("sent", 2)], False, False, False),
    ([("sent", 1), ("delivered", 2), ("sent", 3)], False, False, False),
    ([("sent", 1), ("deleted", 2), ("delivered", 3)], True, False, False),
    ([("sent", 1), ("sent", 1)], False, False, True),
])
def test_status_order_checks(spark, rows, out_of_order, delivered_first, dupes):
    s = statuses(spark, [("m", st, t) for st, t in rows])
    assert (quality.out_of_order_statuses(s).count() > 0) == out_of_order
    assert (lifecycle.delivered_first(s).count() > 0) == delivered_first
    assert (quality.duplicate_statuses(s).count() > 0) == dupes


def test_read_before_sent_is_caught_separately(spark):
    s = statuses(spark, [("m", "read", 1), ("m", "sent", 2)])
    assert quality.read_before_sent(s).count() == 1


def test_rank_with_hot_key_matches_window(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(200)}"
        rows.append((key, rng.choice(["sent", "read"]), at(rng.randrange(0, 400))))
    df = spark.createDataFrame([(k, s, t, t) for k, s, t in rows], STATUS_SCHEMA)
    fast = sorted(tuple(r) for r in rank_within_key(df.select("message_uuid", "status", "inserted_at"),
                                                     "message_uuid", "inserted_at", partitions=7).collect())
    slow = sorted(tuple(r) for r in lifecycle.rank_statuses_window(df).collect())
    assert fast == slow


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(f"n{rng.randrange(300):03d}", f"n{rng.randrange(300):03d}") for _ in range(260)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(64)]  # one long chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in {n for e in edges for n in e}:
        members.setdefault(find(node), []).append(node)
    expected = {n: min(ms) for ms in members.values() for n in ms}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == expected


def test_message_status_keeps_rows_and_uses_latest_exact_status(spark):
    m = messages(spark, [("u1", "outbound", "a", "b", "x", at(0)), ("u1", "outbound", "a", "b", "x", at(0)),
                         ("u2", "outbound", "a", "b", "y", at(0))])
    s = spark.createDataFrame([
        ("u1", "sent", at(1), at(1)), ("u1", "sent", at(5), at(6)), ("u1", "Delivered", at(7), at(7)),
        ("u1", "read", None, at(8)), ("x9", "sent", at(1), at(1)),
    ], STATUS_SCHEMA)
    rows = lifecycle.message_status(m, s).collect()
    assert len(rows) == 3
    u1 = [r for r in rows if r.uuid == "u1"][0]
    assert (u1.sent_at, u1.delivered_at, u1.read_at) == (at(5), None, None)


def test_next_value_with_hot_key_matches_brute_force(spark):
    from chatledger.operators.ranking import next_value_within_key

    rng = random.Random(5)
    rows = []
    for i in range(3000):
        key = "hot" if i % 2 == 0 else f"k{rng.randrange(50):02d}"
        t = rng.randrange(0, 100000)
        rows.append((i, key, t, t if rng.random() < 0.05 else None))
    df = spark.createDataFrame(rows, "id long, k string, t long, v long")
    got = {r.id: r.next_value for r in next_value_within_key(df, "k", "t", "v", partitions=7).collect()}
    for i, key, t, _ in rows:
        want = min((v for _, k2, t2, v in rows if k2 == key and t2 > t and v is not None), default=None)
        assert got[i] == want, (i, key, t)
