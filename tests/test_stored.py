"""Stored-table jobs: create-once, flag steps, rerunnable refresh, late-status merge, append, loads."""

import datetime as dt
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chatledger.operators import duplicates as dup
from chatledger.operators import lifecycle, pairs
from chatledger.plans import plain_sql, stored
from chatledger.sources import catalog
from chatledger.sources.tables import read_messages, read_statuses
from rowcompare import assert_same_rows
from test_exports import csv_bytes, workbook_bytes

CUTOFF = "2024-07-01 00:00:00"


@pytest.fixture()
def ns(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:10]}"
    return catalog.ensure_namespace(spark, name, str(tmp_path / f"{name}.db"))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_flag_on_stored_table_keeps_existing_false(spark, sf001, ns):
    table = f"{ns}.message_status"
    stored.store_message_status(read_messages(spark, sf001), read_statuses(spark, sf001), table)
    assert catalog.add_column_if_missing(spark, table, "is_duplicate", "BOOLEAN") is True
    assert catalog.add_column_if_missing(spark, table, "is_duplicate", "BOOLEAN") is False
    # mark one original message FALSE by hand; the update must keep it
    some = spark.table(table).where(F.col("content").isNotNull()).select("uuid").first().uuid
    catalog.rewrite_table(spark, table, lambda t: t.withColumn(
        "is_duplicate", F.when(F.col("uuid") == some, F.lit(False)).otherwise(F.col("is_duplicate"))))
    stored.flag_stored_duplicates(spark, table)
    flagged = spark.table(table)
    assert flagged.where(F.col("is_duplicate").isNull()).count() == 0
    assert flagged.where(F.col("uuid") == some).first().is_duplicate is False


def test_flag_duplicates_job_matches_sql(spark, sf001, ns):
    assert_same_rows(stored.flag_duplicates(spark, sf001, ns), sf001, plain_sql("flag_duplicates"))


def test_refresh_all_rerun_gives_same_tables(spark, sf001, ns):
    first = rows_of(stored.refresh_all(spark, sf001, ns))
    feeds = [rows_of(spark.table(f"{ns}.{t}")) for t in ("activation_rate", "quick_analytics")]
    # a stale FALSE flag from an earlier state must not survive
    catalog.rewrite_table(spark, f"{ns}.message_status", lambda t: t.withColumn("is_duplicate", F.lit(False)))
    second = rows_of(stored.refresh_all(spark, sf001, ns))
    assert first == second
    assert feeds == [rows_of(spark.table(f"{ns}.{t}")) for t in ("activation_rate", "quick_analytics")]
    assert_same_rows(spark.table(f"{ns}.message_status"), sf001, plain_sql("flag_duplicates"))
    assert_same_rows(spark.table(f"{ns}.activation_rate"), sf001, plain_sql("weekly_users"))
    assert_same_rows(spark.table(f"{ns}.quick_analytics"), sf001, plain_sql("quick_analytics"))


def test_append_messages_flags_batch_and_is_idempotent(spark, sf001, ns):
    messages, statuses = read_messages(spark, sf001), read_statuses(spark, sf001)
    early = messages.where(F.col("inserted_at") < F.lit(CUTOFF).cast("timestamp_ntz"))
    late = messages.where(F.col("inserted_at") >= F.lit(CUTOFF).cast("timestamp_ntz"))
    table = f"{ns}.message_status"
    flagged = dup.apply_duplicate_flag(lifecycle.message_status(early, statuses),
                                       dup.repeated_message_ids(pairs.similar_pairs(early)))
    catalog.materialize(flagged, table)
    before = rows_of(spark.table(table))
    added = stored.append_messages(spark, table, late, statuses)
    assert added == late.count()
    assert stored.append_messages(spark, table, late, statuses) == 0
    assert_same_rows(spark.table(table), sf001, plain_sql("flag_duplicates"))
    assert not (Counter(before) - Counter(rows_of(spark.table(table))))


@pytest.mark.parametrize("job", ["load_workbooks", "load_csv_exports"])
def test_loads_are_full_refreshes(spark, sf001, ns, job):
    first = rows_of(getattr(stored, job)(spark, sf001, ns))
    tables = [rows_of(spark.table(f"{ns}.{t}")) for t in ("raw_messages", "raw_statuses")]
    second = rows_of(getattr(stored, job)(spark, sf001, ns))
    assert first == second
    assert tables == [rows_of(spark.table(f"{ns}.{t}")) for t in ("raw_messages", "raw_statuses")]
    shape = {r.table_name: (r.n_rows, r.n_columns) for r in getattr(stored, job)(spark, sf001, ns).collect()}
    assert set(shape) == {"raw_messages", "raw_statuses"}
    assert shape["raw_statuses"][1] == 4
    assert shape["raw_messages"][1] >= 6


@pytest.mark.parametrize("kind", ["xlsx", "csv"])
def test_loads_find_the_types_of_further_columns(spark, ns, tmp_path, kind):
    # Invented exports, the second without the further columns.
    noon = dt.datetime(2024, 5, 1, 12)
    header, row = ["uuid", "inserted_at", "retry_count", "reviewed_at", "notes"], ["a", noon, "3", noon, "12b"]
    messages, statuses = (header, [row]), (["message_uuid", "status"], [["a", "sent"]])
    if kind == "csv":
        files = [("Messages", csv_bytes(*messages)), ("Messages", csv_bytes(["uuid"], [["b"]])), ("Statuses", csv_bytes(*statuses))]
    else:
        files = [(None, workbook_bytes({"Messages": messages, "Statuses": statuses})), (None, workbook_bytes({"Messages": (["uuid"], [["b"]])}))]
    rows = [(i, str(i), kind, tab, bytearray(body), noon) for i, (tab, body) in enumerate(files)]
    spark.createDataFrame(rows, "file_id long, path string, format string, tab string, body binary, exported_at timestamp_ntz").write.parquet(f"{tmp_path}/data/sheet_files.parquet")
    load = stored.load_csv_exports if kind == "csv" else stored.load_workbooks
    assert rows_of(load(spark, f"{tmp_path}/data", ns)) == [("raw_messages", 2, 5), ("raw_statuses", 1, 2)]
    table = spark.table(f"{ns}.raw_messages")
    assert dict(table.dtypes) == {"uuid": "string", "inserted_at": "timestamp_ntz", "retry_count": "bigint", "reviewed_at": "timestamp_ntz", "notes": "string"}
    assert rows_of(table.select(*header)) == [("a", noon, 3, noon, "12b"), ("b", None, None, None, None)]


def test_sql_similarity_functions_job(spark, sf001):
    out = stored.sql_similarity_functions(spark, sf001)
    pairs_n = pairs.similar_pairs(read_messages(spark, sf001)).count()
    assert out.count() == pairs_n
    assert out.where((F.col("word_similarity") < 0) | (F.col("word_similarity") > 1)).count() == 0


def test_namespaces_land_under_shared_folder(spark):
    name = catalog.fresh_namespace(spark)
    location = spark.sql(f"DESCRIBE DATABASE {name}").where("info_name = 'Location'").first().info_value
    assert os.path.basename(location.rstrip("/")) == f"{name}.db"


def test_rewrite_keeps_partitioning(spark, ns):
    table = f"{ns}.parts"
    df = spark.createDataFrame([("a", 1, "2024-01"), ("b", 2, "2024-02")], "k string, v long, m string")
    catalog.materialize(df, table, partition_by=["m"])
    catalog.rewrite_table(spark, table, lambda t: t.withColumn("v", F.col("v") * 10))
    assert [c.name for c in spark.catalog.listColumns(table) if c.isPartition] == ["m"]
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [("a", 10, "2024-01"), ("b", 20, "2024-02")]


def test_a_failed_write_leaves_the_old_table(spark, ns):
    table = f"{ns}.kv"
    catalog.load_overwrite(spark.createDataFrame([("a", 1)], "k string, v long"), table)
    with pytest.raises(Exception, match="stopped"):
        catalog.rewrite_table(spark, table, lambda t: t.withColumn("v", F.raise_error(F.lit("stopped")).cast("long")))
    assert [tuple(r) for r in spark.table(table).collect()] == [("a", 1)]
    spark.createDataFrame([("b", 5)], "k string, v long").write.insertInto(table)
    catalog.rewrite_table(spark, table, lambda t: t.withColumn("v", F.col("v") + 10))
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [("a", 11), ("b", 15)]
