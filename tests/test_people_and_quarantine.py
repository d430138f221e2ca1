"""Hand-worked results for the reports about users and content, and for rejected rows."""

import datetime as dt
import os
import uuid
from collections import Counter

import pytest

from chatledger.operators import lifecycle, people, quarantine
from chatledger.plans import plain_sql, stored
from chatledger.sources import catalog
from rowcompare import assert_same_rows

MESSAGES = "uuid string, direction string, masked_from_addr string, masked_addressees string, content string, inserted_at timestamp_ntz"
STATUSES = "message_uuid string, status string, timestamp timestamp_ntz, inserted_at timestamp_ntz"
NOON = dt.datetime(2024, 5, 1, 12)  # a Wednesday


def after(**units):
    return NOON + dt.timedelta(**units)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_retention_fills_weeks_without_activity(spark):
    written = [("1", "inbound", "u", "l", "hi", NOON), ("2", "inbound", "u", "l", "hi", after(days=21)), ("3", "inbound", "v", "l", "hi", after(days=4)),
               ("4", "inbound", "v", "l", "hi", after(days=5)), ("5", "outbound", "w", "u", "hi", after(days=90)), ("6", "inbound", None, "l", "hi", after(days=90)), ("1", "inbound", "u", "l", "hi", NOON)]
    week = dt.date(2024, 4, 29)  # Sunday the 5th of May still belongs to it
    assert rows(people.user_retention(spark.createDataFrame(written, MESSAGES))) == {(week, 0, 2, 2), (week, 1, 2, 1), (week, 2, 2, 0), (week, 3, 2, 1)}


def test_missed_messages_count_from_the_last_that_arrived(spark):
    sent = [("1", "u", 0, "delivered"), ("2", "u", 0, "sent"), ("3", "u", 1, "sent"), ("3", "u", 1, "sent"), ("4", "u", 50, "failed sent"), ("5", "u", 60, "failed"),
            ("6", "v", 3, "sent"), ("7", "w", 5, "sent"), ("8", "w", 6, "read"), ("9", None, 6, "sent")]
    messages = spark.createDataFrame([(i, "outbound", "l", user, "x", after(hours=h)) for i, user, h, _ in sent], MESSAGES)
    statuses = spark.createDataFrame([(i, s, after(days=9), NOON) for i, _, _, found in sent for s in found.split()], STATUSES)
    found = people.unreachable_users(lifecycle.message_status(messages, statuses))
    assert rows(found) == {("u", 2, after(hours=1), NOON), ("v", 1, after(hours=3), None)}


def test_an_answer_comes_later_by_at_most_a_day(spark):
    micro = dt.timedelta(microseconds=1)
    messages = [(f"{u}", "outbound", "l", u, text, NOON) for u, text in (("same", "a"), ("late", "a"), ("last", "a"), ("first", "A"), ("other", "b"), ("mute", "b"))]
    messages += [("r1", "inbound", "same", "l", None, NOON), ("r2", "inbound", "late", "l", "x", after(hours=24) + micro), ("r3", "inbound", "last", "l", "x", after(hours=24)),
                 ("r4", "inbound", "first", "l", "x", NOON + micro), ("r5", "inbound", "other", "l2", "x", after(hours=1)), ("r6", "outbound", "mute", "l", None, after(hours=1))]
    df = spark.createDataFrame(messages, MESSAGES)
    statuses = spark.createDataFrame([("late", "sent", NOON, NOON), ("late", "read", NOON, NOON), ("other", "Sent", NOON, NOON)], STATUSES)
    found = people.content_performance(lifecycle.message_status(df, statuses), df)
    assert rows(found) == {("a", 3, 1, 0, 1, 1), ("A", 1, 0, 0, 0, 1), ("b", 2, 0, 0, 0, 0)}


def test_one_of_each_group_of_repeats_stays(spark, monkeypatch):
    monkeypatch.setattr(quarantine, "_COPIES", 3)
    messages = spark.createDataFrame([("a", "inbound", None, "l", "x", NOON)] * 8 + [("b", "Inbound", "u", "l", "x", NOON)] * 2 + [("b", "inbound", "u", "l", "x", NOON)], MESSAGES)
    assert Counter((r["uuid"], r["reason"]) for r in quarantine.checked_messages(messages).collect()) == {
        ("a", None): 1, ("a", "repeated row"): 7, ("b", "invalid direction"): 2, ("b", None): 1}
    statuses = spark.createDataFrame([("a", "sent", None, NOON), ("a", "sent", NOON, NOON), ("a", "sent", NOON, NOON), ("a", "read", None, NOON), ("z", "read", None, NOON), ("z", None, None, NOON)], STATUSES)
    assert Counter((*r[:3], r["reason"]) for r in quarantine.checked_statuses(statuses, messages).collect()) == {
        ("a", "sent", None, "repeated status"): 1, ("a", "sent", NOON, None): 1, ("a", "sent", NOON, "repeated status"): 1, ("a", "read", None, None): 1,
        ("z", "read", None, "unknown message"): 1, ("z", None, None, "invalid status"): 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_and_rejected_rows_are_the_raw_tables(spark, data_root, folder, tmp_path):
    ns, data_dir = f"q_{uuid.uuid4().hex[:10]}", os.path.join(data_root, folder)
    catalog.ensure_namespace(spark, ns, str(tmp_path / "q.db"))
    assert_same_rows(stored.quarantine_raw_rows(spark, data_dir, ns), data_dir, plain_sql("quarantine_raw_rows"))
    for name in ("messages", "statuses"):
        together = spark.table(f"{ns}.clean_{name}").unionByName(spark.table(f"{ns}.rejected_{name}").drop("reason"))
        raw = spark.read.parquet(f"{data_dir}/raw_{name}.parquet")
        assert together.exceptAll(raw).count() == raw.exceptAll(together).count() == 0
