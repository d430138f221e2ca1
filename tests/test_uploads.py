"""Loads of mixed exports: decoding by contents, column types, unusable files, reruns."""

import datetime as dt
import uuid
from collections import Counter

import pytest

from chatledger.plans import stored
from chatledger.sources import catalog, exports, uploads
from chatledger.sources.tables import read_table
from test_exports import csv_bytes, workbook_bytes

UPLOADS = "file_id long, path string, body binary, uploaded_at timestamp_ntz"
STATUS_HEADER = ["message_uuid", "status", "timestamp", "inserted_at"]
NOON = dt.datetime(2024, 5, 1, 12)
# Invented exports for the test: names say nothing about what the files hold.
MESSAGES = [["uuid", "inserted_at", "content", "retry_count", "reviewed_at", "notes", "empty"],
            ["a", NOON, 'x, "y"\r\nz', "3", NOON, "007a", None], ["b", NOON, None, None, None, "1", None]]
STATUSES = [STATUS_HEADER, ["a", "sent", NOON, NOON]]


@pytest.fixture()
def ns(spark, tmp_path):
    name = f"u_{uuid.uuid4().hex[:10]}"
    return catalog.ensure_namespace(spark, name, str(tmp_path / f"{name}.db"))


def stored_folder(spark, folder, bodies):
    rows = [(i, f"file {i}.XLSX", bytearray(b), NOON + dt.timedelta(days=i)) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, UPLOADS).write.mode("overwrite").parquet(f"{folder}/upload_files.parquet")
    return str(folder)


def test_contents_decide_and_types_follow_from_all_values(spark, ns, tmp_path):
    book = workbook_bytes({"Summary": (["uuid"], [["no"]]), "Statuses": (STATUSES[0], STATUSES[1:]), "Messages": (["retry_count", "uuid"], [["12", "c"], [None, "d"]])})
    csv = csv_bytes(MESSAGES[0], MESSAGES[1:])
    folder = stored_folder(spark, tmp_path, [csv, b"\xef\xbb\xbf" + csv_bytes(*STATUSES[:1], STATUSES[1:]).replace(b"\r\n", b"\n"), book, csv])
    report = {tuple(r) for r in stored.load_upload_folder(spark, folder, ns).collect()}
    extra = {("raw_messages", "retry_count", "bigint", 6, 3), ("raw_messages", "reviewed_at", "timestamp_ntz", 6, 2), ("raw_messages", "notes", "string", 6, 4),
             ("raw_messages", "empty", "string", 6, 0), ("raw_messages", "message_type", "string", 6, 0), ("raw_messages", "uuid", "string", 6, 6),
             ("raw_statuses", "timestamp", "timestamp_ntz", 2, 2)}
    assert extra <= report and len(report) == 12 + 4
    rows = {(r["uuid"], r["content"], r["retry_count"], r["inserted_at"], r["reviewed_at"]) for r in spark.table(f"{ns}.raw_messages").collect()}
    assert rows == {("a", 'x, "y"\r\nz', 3, NOON, NOON), ("b", None, None, NOON, None), ("c", None, 12, None, None), ("d", None, None, None, None)}


@pytest.mark.parametrize("body", [b"id,text\r\n1,hi\r\n", b"PK broken", b"", b"\xff\xfe\x00", workbook_bytes({"Summary": (["uuid"], [])})])
def test_an_unusable_file_is_named_and_changes_nothing(spark, ns, tmp_path, body):
    good = csv_bytes(MESSAGES[0], MESSAGES[1:])
    stored.load_upload_folder(spark, stored_folder(spark, tmp_path, [good]), ns)
    with pytest.raises(Exception, match="file 1.XLSX"):
        stored.load_upload_folder(spark, stored_folder(spark, tmp_path, [good, body]), ns)
    assert spark.table(f"{ns}.raw_messages").count() == 2


def test_loads_of_the_sample_match_a_decoder_of_single_files(spark, ns, sf001):
    stored.load_upload_folder(spark, sf001, ns)
    files = [(f["path"], bytes(f["body"])) for f in read_table(spark, sf001, "upload_files").collect()]
    expected = Counter()
    for path, body in files:
        for table, number, cells in uploads.file_records(path, body):
            if number:
                expected[table, dict(cells).get("uuid") or dict(cells).get("message_uuid")] += 1
    found = Counter(("raw_messages", r["uuid"]) for r in spark.table(f"{ns}.raw_messages").collect())
    found += Counter(("raw_statuses", r["message_uuid"]) for r in spark.table(f"{ns}.raw_statuses").collect())
    assert found == expected
    assert max(len(r["content"] or "") for r in spark.table(f"{ns}.raw_messages").collect()) > 131_072


def snapshot(spark, ns):
    return {t: Counter(map(repr, spark.table(f"{ns}.{t}").collect())) for t in ("raw_messages", "raw_statuses", "data_quality_report", "message_status", "activation_rate", "quick_analytics")}


def test_dashboard_run_continues_after_a_stop_at_any_stage(spark, ns, sf001, monkeypatch, tmp_path):
    stored.uploads_to_dashboard(spark, sf001, ns)
    clean = snapshot(spark, ns)
    assert all(clean.values())
    other = catalog.ensure_namespace(spark, f"{ns}_b", str(tmp_path / "b.db"))
    whole = catalog.switch_to
    for stage in range(5):
        left = [stage]

        def stops(*args):
            if not left[0]:
                raise KeyboardInterrupt
            left[0] -= 1
            whole(*args)

        monkeypatch.setattr(catalog, "switch_to", stops)
        with pytest.raises(KeyboardInterrupt):
            stored.uploads_to_dashboard(spark, sf001, other)
    monkeypatch.setattr(catalog, "switch_to", whole)
    stored.uploads_to_dashboard(spark, sf001, other)
    assert snapshot(spark, other) == clean


def test_large_worksheets_are_read_piece_by_piece():
    import tracemalloc

    def peak(rows):
        body = workbook_bytes({"Messages": (["uuid", "content"], [[f"u{i}", "text " * 20] for i in range(rows)])}, inline=True)
        tracemalloc.start()
        n = sum(1 for _ in exports.Workbook(body).rows("Messages"))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert n == rows + 1
        return most - len(body)

    assert peak(20_000) < 2 * max(peak(2_000), 1_000_000)


def test_a_header_is_read_without_the_rest():
    # A made-up sheet that breaks off after its first rows: reading the header doesn't get that far.
    body = workbook_bytes({"Messages": (["uuid"], [[f"u{i}" * 50] for i in range(5_000)])}, inline=True)
    broken = body.replace(b"u4999", b"<<<<<")
    rows = exports.Workbook(broken).rows("Messages")
    assert next(rows) == {0: "uuid"}
    with pytest.raises(Exception):
        list(rows)
