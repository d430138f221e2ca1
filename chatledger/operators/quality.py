"""Data-quality checks over the raw tables.

Each check returns the offending rows (healthy data gives none), except the
value-domain counts, which return one row per distinct value.  All value
comparisons are exact: case and trailing spaces matter.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.functions.timeparts import seconds_between
from chatledger.operators.lifecycle import KNOWN_STATUSES, delivered_first, first_status_times

VALID_DIRECTIONS = ("inbound", "outbound")

# Lifecycle order rules over first_status_times: (earlier stage, later stage)
# pairs; a rule flags a message when the later stage was recorded strictly
# before the earlier one.
DEFAULT_ORDER_RULES = (("sent", "delivered"), ("delivered", "read"), ("sent", "deleted"), ("delivered", "deleted"))


def duplicate_statuses(statuses: DataFrame) -> DataFrame:
    """Groups of (message_uuid, status, inserted_at) holding more than one row, with ``cnt``."""
    return (
        statuses.groupBy("message_uuid", "status", "inserted_at")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value of ``column`` (NULL included), as ``column, cnt``."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("cnt"))


def status_counts(statuses: DataFrame) -> DataFrame:
    return value_counts(statuses, "status")


def direction_counts(messages: DataFrame) -> DataFrame:
    return value_counts(messages, "direction")


def invalid_directions(ms: DataFrame) -> DataFrame:
    """Rows whose direction is non-NULL and neither ``'inbound'`` nor ``'outbound'``."""
    d = F.col("direction")
    return ms.where(d.isNotNull() & ~d.isin(*VALID_DIRECTIONS))


def invalid_statuses(statuses: DataFrame) -> DataFrame:
    """Status rows whose status is non-NULL and not one of the five known values."""
    s = F.col("status")
    return statuses.where(s.isNotNull() & ~s.isin(*KNOWN_STATUSES))


def orphan_statuses(statuses: DataFrame, messages: DataFrame) -> DataFrame:
    """Status rows whose ``message_uuid`` matches no message ``uuid``."""
    ids = messages.select(F.col("uuid").alias("_id")).where(F.col("_id").isNotNull()).distinct()
    return statuses.join(ids, statuses["message_uuid"] == ids["_id"], "left_anti")


def outbound_without_status(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Outbound message rows for which no status row exists at all."""
    ids = statuses.select(F.col("message_uuid").alias("_id")).distinct()
    outbound = messages.where(F.col("direction") == "outbound")
    return outbound.join(ids, outbound["uuid"] == ids["_id"], "left_anti")


def repeated_message_rows(messages: DataFrame) -> DataFrame:
    """Ids in two or more message rows: ``n_rows`` and ``n_versions`` (distinct full rows, NULL = NULL).

    Rows are first counted per distinct full row -- exact copies collapse
    map-side, so an id repeated many times is not shuffled row by row -- and
    then per ``uuid``, a shuffle of one row per version.
    """
    cols = messages.columns
    versions = messages.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("uuid")
        .agg(F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


def address_role_overlap(messages: DataFrame) -> DataFrame:
    """Per valid direction, addresses seen both as sender and as recipient (not necessarily one row).

    One pass: each row contributes (direction, address, role) twice, and a
    partial aggregate per (direction, address) keeps a busy address's rows
    from being shuffled one by one.
    """
    rows = messages.where(F.col("direction").isin(*VALID_DIRECTIONS)).select(
        "direction",
        F.inline(F.array(
            F.struct(F.col("masked_from_addr").alias("address"), F.lit(1).alias("_s"), F.lit(0).alias("_r")),
            F.struct(F.col("masked_addressees").alias("address"), F.lit(0).alias("_s"), F.lit(1).alias("_r")),
        )),
    ).where(F.col("address").isNotNull())
    roles = rows.groupBy("direction", "address").agg(F.max("_s").alias("_s"), F.max("_r").alias("_r"))
    return roles.where((F.col("_s") == 1) & (F.col("_r") == 1)).select("direction", "address")


def _before(later: str, earlier: str) -> Column:
    # Comparisons with a NULL side are NULL, which a filter treats as false.
    return F.col(f"{later}_time") < F.col(f"{earlier}_time")


def order_violation(rules: Sequence[tuple[str, str]] = DEFAULT_ORDER_RULES) -> Column:
    """TRUE for a first_status_times row breaking any (earlier, later) rule, strictly; never NULL."""
    cond = F.lit(False)
    for earlier, later in rules:
        cond = cond | F.coalesce(_before(later, earlier), F.lit(False))
    return cond


def out_of_order_statuses(statuses: DataFrame,
                          rules: Sequence[tuple[str, str]] = DEFAULT_ORDER_RULES) -> DataFrame:
    """Rows of :func:`first_status_times` breaking any (earlier, later) rule, strictly."""
    return first_status_times(statuses).where(order_violation(rules))


def read_before_sent(statuses: DataFrame) -> DataFrame:
    """First-record times where read was recorded strictly before sent (the case the default rules miss)."""
    return out_of_order_statuses(statuses, rules=(("sent", "read"),))


def sent_then_failed(statuses: DataFrame) -> DataFrame:
    """Ids with both a ``sent`` and a ``failed`` row, with their latest event times."""
    s = F.col("status")
    per_id = statuses.where(s.isin("sent", "failed")).groupBy("message_uuid").agg(
        F.max((s == "sent").cast("int")).alias("_has_sent"),
        F.max((s == "failed").cast("int")).alias("_has_failed"),
        F.max(F.when(s == "sent", F.col("timestamp"))).alias("sent_at"),
        F.max(F.when(s == "failed", F.col("timestamp"))).alias("failed_at"),
    )
    return per_id.where((F.col("_has_sent") == 1) & (F.col("_has_failed") == 1)).select(
        "message_uuid", "sent_at", "failed_at"
    )


def negative_read_latency(ms: DataFrame) -> DataFrame:
    """Outbound ids whose latest read precedes their latest sent, with the (negative) gap in seconds."""
    rows = ms.where(
        (F.col("direction") == "outbound") & F.col("sent_at").isNotNull() & F.col("read_at").isNotNull()
        & (F.col("read_at") < F.col("sent_at"))
    )
    return rows.select("uuid", "sent_at", "read_at").distinct().select(
        "uuid", "sent_at", "read_at", seconds_between("sent_at", "read_at").alias("gap_seconds")
    )


def null_count(df: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def table_shape(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Load audit: ``table_name, n_rows, n_columns`` for each (name, DataFrame)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("long").alias("n_columns")
        )
        for name, df in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_counts(checks: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """One row per named check: ``check, failing_rows`` (zero counts included)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("failing_rows")).select(F.lit(name).alias("check"), "failing_rows")
        for name, df in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _as_check_rows(one_row: DataFrame) -> DataFrame:
    """Turn a one-row aggregate with one column per check into ``check, failing_rows`` rows."""
    return one_row.unpivot([], one_row.columns, "check", "failing_rows")


def data_quality_report(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Number of rows each quality check flags, plus NULL directions and statuses.

    Checks that are plain row filters share one conditional-aggregate pass per
    table, and the two order checks share one first-status pivot; the others
    need their own grouping or join.
    """
    s, d = F.col("status"), F.col("direction")
    status_filters = statuses.agg(
        F.count(F.when(s.isNotNull() & ~s.isin(*KNOWN_STATUSES), F.lit(1))).alias("invalid_statuses"),
        F.count(F.when(s.isNull(), F.lit(1))).alias("null_status"),
    )
    message_filters = messages.agg(
        F.count(F.when(d.isNotNull() & ~d.isin(*VALID_DIRECTIONS), F.lit(1))).alias("invalid_directions"),
        F.count(F.when(d.isNull(), F.lit(1))).alias("null_direction"),
    )
    order = first_status_times(statuses).agg(
        F.count(F.when(order_violation(), F.lit(1))).alias("out_of_order_statuses"),
        F.count(F.when(order_violation((("sent", "read"),)), F.lit(1))).alias("read_before_sent"),
    )
    grouped = check_counts([
        ("duplicate_statuses", duplicate_statuses(statuses)),
        ("delivered_first", delivered_first(statuses)),
        ("orphan_statuses", orphan_statuses(statuses, messages)),
        ("outbound_without_status", outbound_without_status(messages, statuses)),
        ("repeated_message_rows", repeated_message_rows(messages)),
        ("address_role_overlap", address_role_overlap(messages)),
    ])
    rows = [_as_check_rows(status_filters), _as_check_rows(message_filters), _as_check_rows(order), grouped]
    out = rows[0]
    for part in rows[1:]:
        out = out.unionByName(part)
    return out.select("check", F.col("failing_rows").cast("long"))
