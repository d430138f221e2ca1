"""Jobs that store tables in a catalog namespace.

Table semantics:

* ``build_message_status`` is create-once: it fails, writing nothing, when
  ``message_status`` already exists.
* ``flag_duplicates`` updates the stored table: adds ``is_duplicate`` only if
  missing, sets FALSE for repeated ids while keeping other values, fills the
  remaining NULLs with TRUE, and writes the result back (staged, then written over the table).
* ``refresh_all`` recomputes everything from the raw tables and *overwrites*
  ``message_status``, ``activation_rate`` and ``quick_analytics``, so a rerun --
  also after a stop part-way -- leaves the same tables as one clean run.
* ``merge_late_statuses`` and ``append_messages`` update a stored
  ``message_status`` in place of a rebuild.

Every ``(spark, data_dir)`` job writes into a new namespace under the shared
work folder unless one is given, so repeated calls never collide.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.functions.similarity import register_similarity_functions
from chatledger.operators import duplicates as dup
from chatledger.operators import history, lifecycle, metrics, pairs, quality, quarantine
from chatledger.sources import catalog, exports, uploads
from chatledger.sources.tables import UPLOAD_FILES, read_messages, read_sheet_files, read_statuses, read_table

MESSAGE_STATUS = "message_status"
ACTIVATION_RATE = "activation_rate"
QUICK_ANALYTICS = "quick_analytics"
QUALITY_REPORT = "data_quality_report"
MESSAGE_HISTORY = "message_history"
RAW_MESSAGES = "raw_messages"
RAW_STATUSES = "raw_statuses"


def _namespace(spark: SparkSession, namespace: str | None) -> str:
    if namespace is None:
        return catalog.fresh_namespace(spark)
    return catalog.ensure_namespace(spark, namespace)


# --- message_status ----------------------------------------------------------

def store_flagged_message_status(messages: DataFrame, statuses: DataFrame, table: str) -> None:
    """Create ``table`` as message_status with both duplicate flags; fails if it exists."""
    repeated = dup.find_repeats(messages)
    catalog.materialize(dup.apply_duplicate_flag(lifecycle.message_status(messages, statuses), repeated), table)


def store_message_status(messages: DataFrame, statuses: DataFrame, table: str) -> None:
    """Create ``table`` as message_status; fails, writing nothing, if it exists."""
    catalog.materialize(lifecycle.message_status(messages, statuses), table)


def build_message_status(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Build and store message_status from the raw tables; returns the stored table."""
    ns = _namespace(spark, namespace)
    table = catalog.qualified(ns, MESSAGE_STATUS)
    store_message_status(read_messages(spark, data_dir), read_statuses(spark, data_dir), table)
    return spark.table(table)


def flag_stored_duplicates(spark: SparkSession, table: str, within_seconds: int = 600,
                           threshold: float = 1.0) -> None:
    """Flag later copies in a stored message_status table (see module docstring)."""
    catalog.add_column_if_missing(spark, table, "is_duplicate", "BOOLEAN")

    def flagged(current: DataFrame) -> DataFrame:
        repeated = dup.find_repeats(current, within_seconds, threshold)
        return dup.apply_duplicate_flag(current, repeated)

    catalog.rewrite_table(spark, table, flagged)


def flag_duplicates(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Build message_status, then add and fill the duplicate flag on the stored table."""
    ns = _namespace(spark, namespace)
    table = catalog.qualified(ns, MESSAGE_STATUS)
    store_message_status(read_messages(spark, data_dir), read_statuses(spark, data_dir), table)
    flag_stored_duplicates(spark, table)
    return spark.table(table)


# --- dashboard feeds -----------------------------------------------------------

def activation_rate_feed(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Store the weekly total/active users feed as ``activation_rate``; returns it ordered by week."""
    ns = _namespace(spark, namespace)
    table = catalog.qualified(ns, ACTIVATION_RATE)
    catalog.load_overwrite(metrics.weekly_users(read_messages(spark, data_dir)), table)
    return spark.table(table).orderBy("week")


def quick_analytics_feed(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Store the tagged delivery-metrics feed as ``quick_analytics``; returns it in report order."""
    ns = _namespace(spark, namespace)
    table = catalog.qualified(ns, QUICK_ANALYTICS)
    ms = lifecycle.message_status(read_messages(spark, data_dir), read_statuses(spark, data_dir))
    catalog.load_overwrite(metrics.quick_analytics(ms), table)
    return spark.table(table).orderBy("query_type", "week", "status")


def refresh_tables(spark: SparkSession, messages: DataFrame, statuses: DataFrame, namespace: str) -> None:
    """Recompute and overwrite message_status (flagged), activation_rate and quick_analytics.

    Stage 1 derives the flagged message_status from the raw rows only, so an
    earlier FALSE flag never survives; stages 2 and 3 read the table stage 1
    stored.  Every stage overwrites, so rerunning after a stop is safe.
    """
    catalog.ensure_namespace(spark, namespace)
    ms_table = catalog.qualified(namespace, MESSAGE_STATUS)
    repeated = dup.find_repeats(messages)
    flagged = dup.apply_duplicate_flag(lifecycle.message_status(messages, statuses), repeated)
    catalog.load_overwrite(flagged, ms_table)
    stored = spark.table(ms_table)
    catalog.load_overwrite(metrics.weekly_users(stored), catalog.qualified(namespace, ACTIVATION_RATE))
    catalog.load_overwrite(metrics.quick_analytics(stored), catalog.qualified(namespace, QUICK_ANALYTICS))


def refresh_all(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """One rerunnable run of every stage; returns the flagged message_status table."""
    ns = _namespace(spark, namespace)
    refresh_tables(spark, read_messages(spark, data_dir), read_statuses(spark, data_dir), ns)
    return spark.table(catalog.qualified(ns, MESSAGE_STATUS))


# --- incremental updates of a stored message_status ----------------------------

def merge_late_statuses(spark: SparkSession, table: str, late_statuses: DataFrame) -> None:
    """Apply status rows recorded late to a stored message_status without rebuilding it.

    Each of the five times becomes the greater of its stored value and the
    batch's latest matching timestamp.  Message rows are neither added nor
    removed, and applying a batch twice changes nothing the second time.

    On a table partitioned by ``inserted_month`` (see :func:`store_partitioned`)
    only the partitions holding messages the batch touches are rewritten;
    other tables are rewritten whole.
    """
    batch = lifecycle.latest_status_times(lifecycle.settable_statuses(late_statuses))
    batch = batch.select(F.col("message_uuid").alias("_m"), *[F.col(c).alias(f"_b_{c}") for c in lifecycle.LATEST_COLUMNS])
    partition_cols = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]

    def merged(rows: DataFrame) -> DataFrame:
        joined = rows.join(batch, rows["uuid"] == batch["_m"], "left")
        out = [
            F.greatest(rows[c], F.col(f"_b_{c}")).alias(c) if c in lifecycle.LATEST_COLUMNS else rows[c]
            for c in rows.columns
        ]
        return joined.select(*out)

    if not partition_cols:
        catalog.rewrite_table(spark, table, merged)
        return
    stored = spark.table(table)
    touched = (
        stored.join(batch, stored["uuid"] == batch["_m"], "left_semi").select(*partition_cols).distinct()
    )
    rows = stored.join(touched, partition_cols, "left_semi").select(*stored.columns)
    catalog.overwrite_partitions(merged(rows), table)


def store_partitioned(ms: DataFrame, table: str) -> None:
    """Store message_status partitioned by ``inserted_month`` (``'YYYY-MM'``), create-once."""
    with_month = ms.withColumn("inserted_month", F.date_format("inserted_at", "yyyy-MM"))
    catalog.materialize(with_month, table, partition_by=["inserted_month"])


def append_messages(spark: SparkSession, table: str, batch: DataFrame, statuses: DataFrame,
                    within_seconds: int = 600, threshold: float = 1.0) -> int:
    """Append a batch of message rows to a stored, flagged message_status and flag the batch.

    Only batch rows not already stored are appended (compared on all message
    columns as a multiset, against the stored rows inside the batch's time
    span), so appending the same batch again adds nothing.
    Stored rows keep their values.  An appended row is a repeat (``is_repeat``
    TRUE, ``is_duplicate`` FALSE) when it copies an earlier stored *or* batch
    message within the window.  Only stored rows that could be that earlier
    copy -- recorded at most ``within_seconds + 1`` seconds before the batch's
    first row -- are read for the pair join.  Returns the number of rows added.
    """
    stored = spark.table(table)
    message_cols = list(batch.columns)

    def ntz(ts: _dt.datetime):
        return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")

    span = batch.agg(F.min("inserted_at").alias("lo"), F.max("inserted_at").alias("hi")).first()
    if span.lo is None:
        return 0
    # A stored copy of a batch row has the same inserted_at, so only the batch's time span is compared.
    same_span = stored.where(F.col("inserted_at").between(ntz(span.lo), ntz(span.hi))).select(*message_cols)
    new_rows = catalog.checkpoint(batch.select(*message_cols).exceptAll(same_span))
    first_new = new_rows.agg(F.min("inserted_at")).first()[0]
    if first_new is None:
        return 0
    horizon = first_new - _dt.timedelta(seconds=within_seconds + 1)
    recent = stored.where(F.col("inserted_at") >= ntz(horizon)).select(*message_cols)
    candidates = recent.unionByName(new_rows)
    new_ids = new_rows.select("uuid").distinct()
    repeats = dup.find_repeats(candidates, within_seconds, threshold)
    if "is_duplicate" in stored.columns:  # a message that repeated an earlier one long ago still does
        repeats = repeats.unionByName(stored.where(~F.col("is_duplicate")).select("uuid")).distinct()
    repeats = repeats.join(new_ids, "uuid", "left_semi")
    relevant = statuses.join(new_ids.select(F.col("uuid").alias("message_uuid")), "message_uuid", "left_semi")
    ms = lifecycle.message_status(new_rows, relevant)
    flagged = dup.apply_duplicate_flag(ms, repeats)
    flagged.select(*stored.columns).write.insertInto(table)
    return new_rows.count()


# --- loads from uploaded exports -----------------------------------------------

def _load_tab(decoded: DataFrame, header_names: DataFrame, name: str, time_parser, table: str) -> int:
    """Overwrite ``table`` with the decoded rows of raw table ``name``; returns the number of distinct header names.

    It has the header columns and no others; the types of those that only some exports have follow from all their values.
    """
    names = [r.name for r in header_names.select(F.explode("names").alias("name")).distinct().orderBy("name").collect()]
    decoded = catalog.checkpoint(decoded)
    found = uploads.column_types(decoded.withColumn("table_name", F.lit(name)))[name]
    types = {c: t for c, t in found.items() if c in names} | {c: "string" for c in names if c not in found} or found

    def column(header: str, kind: str) -> Column:
        text = F.col("cells").getItem(header)
        return (time_parser(text) if kind == "timestamp_ntz" else text.cast(kind)).alias(header)

    catalog.load_overwrite(decoded.select(*[column(*of) for of in types.items()]), table)
    return len(names)


def _shape_report(spark: SparkSession, loaded: list[tuple[str, str, int]]) -> DataFrame:
    parts = [
        spark.table(table).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(n_columns).cast("long").alias("n_columns"))
        for name, table, n_columns in loaded
    ]
    return parts[0].unionByName(parts[1])


def load_workbooks(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Full refresh of raw_messages and raw_statuses from every uploaded workbook; returns their shapes."""
    ns = _namespace(spark, namespace)
    files = read_sheet_files(spark, data_dir)
    loaded = []
    for tab, name in (("Messages", RAW_MESSAGES), ("Statuses", RAW_STATUSES)):
        table = catalog.qualified(ns, name)
        n_cols = _load_tab(exports.decode_workbooks(files, tab), exports.workbook_header_names(files, tab),
                           name, exports.timestamp_from_serial, table)
        loaded.append((name, table, n_cols))
    return _shape_report(spark, loaded)


def load_csv_exports(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Full refresh of raw_messages and raw_statuses from the CSV exports; returns their shapes."""
    ns = _namespace(spark, namespace)
    files = read_sheet_files(spark, data_dir)
    loaded = []
    for tab, name in (("Messages", RAW_MESSAGES), ("Statuses", RAW_STATUSES)):
        table = catalog.qualified(ns, name)
        n_cols = _load_tab(exports.decode_csv(files, tab), exports.csv_header_names(files, tab),
                           name, exports.timestamp_from_text, table)
        loaded.append((name, table, n_cols))
    return _shape_report(spark, loaded)


def load_uploaded_tables(spark: SparkSession, upload_files: DataFrame, namespace: str) -> None:
    """Full refresh of raw_messages and raw_statuses from mixed exports; an unusable file stops it before any table changes."""
    decoded = catalog.checkpoint(uploads.decode(upload_files))
    records = decoded.where("row_number > 0")
    catalog.overwrite_together(spark, {
        catalog.qualified(namespace, table): records.where(F.col("table_name") == table).select(*uploads.typed(types))
        for table, types in uploads.column_types(decoded).items()})


def load_upload_folder(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Load all exports of ``upload_files`` and report each column: ``table_name, column_name, column_type, n_rows, n_filled``."""
    ns = _namespace(spark, namespace)
    load_uploaded_tables(spark, read_table(spark, data_dir, UPLOAD_FILES), ns)

    def columns_of(name: str) -> DataFrame:
        table = spark.table(catalog.qualified(ns, name))
        counts = table.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(table.columns)])
        rows = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(t).alias("column_type"), F.col("n_rows"), F.col(f"n{i}").alias("n_filled"))
                for i, (c, t) in enumerate(table.dtypes)]
        return counts.select(F.inline(F.array(*rows)))

    return columns_of(RAW_MESSAGES).unionByName(columns_of(RAW_STATUSES))


def uploads_to_dashboard(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """From the folder of exports to both raw tables, data_quality_report, flagged message_status and both dashboard feeds.

    Each stage reads the stored tables of the ones before and replaces its own, so a run after one that stopped
    partway, or a second one over the same files, leaves what a single clean run does.  Returns message_status.
    """
    ns = _namespace(spark, namespace)
    load_uploaded_tables(spark, read_table(spark, data_dir, UPLOAD_FILES), ns)
    messages, statuses = (spark.table(catalog.qualified(ns, name)).select(*uploads.COLUMNS[name]) for name in (RAW_MESSAGES, RAW_STATUSES))
    catalog.load_overwrite(quality.data_quality_report(messages, statuses), catalog.qualified(ns, QUALITY_REPORT))
    refresh_tables(spark, messages, statuses, ns)
    return spark.table(catalog.qualified(ns, MESSAGE_STATUS))


def message_history(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Store every version of each message record in ``upload_files`` as ``message_history``, with the time it held.

    ``valid_from <= t AND (valid_to IS NULL OR t < valid_to)`` gives the messages as the exports up to time ``t`` had them.
    """
    table = catalog.qualified(_namespace(spark, namespace), MESSAGE_HISTORY)
    records = uploads.decode(read_table(spark, data_dir, UPLOAD_FILES)).where((F.col("row_number") > 0) & (F.col("table_name") == RAW_MESSAGES))
    catalog.load_overwrite(history.record_versions(records.select("file_id", "uploaded_at", "row_number", *uploads.typed(uploads.COLUMNS[RAW_MESSAGES]))), table)
    return spark.table(table)


# --- quarantine ------------------------------------------------------------------

def quarantine_raw_rows(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Store clean and rejected rows of both raw tables apart; returns the rejected: ``table_name, id, inserted_at, reason``.

    Tables ``clean_messages`` and ``clean_statuses`` have the columns of the raw tables, ``rejected_messages`` and
    ``rejected_statuses`` also the reason.
    """
    ns = _namespace(spark, namespace)
    messages, statuses = read_messages(spark, data_dir), read_statuses(spark, data_dir)
    tables, found = {}, []
    for name, raw, id_column, checked in (("messages", RAW_MESSAGES, "uuid", quarantine.checked_messages(messages)),
                                          ("statuses", RAW_STATUSES, "message_uuid", quarantine.checked_statuses(statuses, messages))):
        checked = catalog.checkpoint(checked)
        rejected = catalog.qualified(ns, f"rejected_{name}")
        tables |= {catalog.qualified(ns, f"clean_{name}"): checked.where("reason IS NULL").drop("reason"), rejected: checked.where("reason IS NOT NULL")}
        found.append((raw, rejected, id_column))
    catalog.overwrite_together(spark, tables)
    parts = [spark.table(rejected).select(F.lit(raw).alias("table_name"), F.col(id_column).alias("id"), "inserted_at", "reason") for raw, rejected, id_column in found]
    return parts[0].unionByName(parts[1])


# --- SQL-callable scorers --------------------------------------------------------

def sql_similarity_functions(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Register the scorers for SQL -- per session and persistently in a namespace -- and use them.

    Scores the ten-minute same-conversation pairs from SQL: the word and
    bigram scores through the session functions, the any-script word score
    through the function stored in the namespace's catalog.
    """
    ns = _namespace(spark, namespace)
    register_similarity_functions(spark)
    register_similarity_functions(spark, ns)
    view = f"candidate_pairs_{ns}"
    pairs.candidate_pairs(read_messages(spark, data_dir), ("masked_from_addr", "masked_addressees"), 600) \
        .createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT uuid_1, uuid_2, word_jaccard(content_1, content_2) AS word_similarity, "
        f"bigram_jaccard(content_1, content_2) AS bigram_similarity, "
        f"{ns}.unicode_jaccard(content_1, content_2) AS unicode_similarity, time_1, time_2 FROM {view}"
    )
