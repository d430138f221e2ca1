"""Conversations, users who wait for an answer, and versions of records, with hand-worked and brute-force results."""

import datetime as dt
import os
import random
import uuid

import pytest

from chatledger.operators import people
from chatledger.plans import stored
from chatledger.sources import catalog
from test_exports import csv_bytes
from test_people_and_quarantine import MESSAGES, NOON, after, rows
from test_uploads import UPLOADS


@pytest.fixture()
def ns(spark, tmp_path):
    name = f"d_{uuid.uuid4().hex[:10]}"
    return catalog.ensure_namespace(spark, name, str(tmp_path / f"{name}.db"))


def test_a_pause_of_more_than_a_day_ends_a_conversation(spark):
    micro = dt.timedelta(microseconds=1)
    # Made-up chat: the third message comes exactly a day after the second, the fourth a microsecond too late.
    chat = [("1", "outbound", "l", "u", "x", NOON), ("1", "outbound", "l", "u", "x", NOON), ("2", "inbound", "u", "l", None, after(hours=20)), ("3", "inbound", "u", "l", "x", after(hours=44)),
            ("4", "inbound", "u", "l", "x", after(hours=68) + micro), ("5", "outbound", "l", "u", "x", after(hours=68) + micro), ("4", "inbound", "u", "l", "x", after(hours=69)),
            ("6", "outbound", "m", "u", "x", NOON), ("7", "Inbound", "u", "m", "x", NOON), ("8", "inbound", None, "l", "x", NOON), ("9", "outbound", "l", None, "x", NOON)]
    assert rows(people.user_conversations(spark.createDataFrame(chat, MESSAGES))) == {
        ("u", "l", NOON, after(hours=44), False, 2, 1), ("u", "l", after(hours=68) + micro, after(hours=69), True, 1, 1), ("u", "m", NOON, NOON, False, 0, 1)}
    assert people.user_conversations(spark.createDataFrame([], MESSAGES)).count() == 0


def waiting(chat):
    """Compare each question with every answer."""
    found = {}
    for i, direction, sender, addressee, _, at in chat:
        if direction == "inbound" and not any(d == "outbound" and (s, a) == (addressee, sender) and t > at for _, d, s, a, _, t in chat):
            found.setdefault((sender, addressee), []).append((at, i))
    return {(*key, min(open_)[0], len({i for _, i in open_})) for key, open_ in found.items()}


def test_versions_hold_until_the_record_changes(spark, ns, tmp_path):
    header = ["uuid", "content", "inserted_at", "notes"]

    def export(*records):
        return bytearray(csv_bytes(header, [[i, text, NOON, note] for i, text, note in records]))

    # Invented exports: "a" changes and changes back, "b" is missing from later files, and notes are no part of a record.
    days = [export(("a", "old", "1"), ("b", "stays", None)), export(("a", "old", "2"), (None, "no id", None)), export(("a", "no", None), ("a", "new", None)), export(("a", "old", None))]
    files = [(i, f"{i}", body, after(days=i)) for i, body in enumerate(days)]
    files += [(9, "again", export(("c", "second", None)), after(days=1)), (8, "other", export(("c", "first", None)), after(days=1)), files[2]]
    spark.createDataFrame(files[::-1], UPLOADS).write.parquet(f"{tmp_path}/data/upload_files.parquet")
    for _ in range(2):
        found = stored.message_history(spark, f"{tmp_path}/data", ns).select("uuid", "content", "valid_from", "valid_to")
        assert sorted(map(tuple, found.collect()), key=str) == sorted([
            ("a", "old", NOON, after(days=2)), ("a", "new", after(days=2), after(days=3)), ("a", "old", after(days=3), None), ("b", "stays", NOON, None), ("c", "second", after(days=1), None)], key=str)
