"""Weekly dashboard metrics over ``message_status``.

* weekly users and activation rate (string ``'YYYY-WW'`` weeks, since 2023-07-01)
* weekly read rate, status counts and read-latency distributions (integer
  ``YYYYWW`` week keys, outbound messages, since 2024-01-01)
* ``quick_analytics``: the three delivery metrics in one tagged table

Distinct counts are planned as two-level aggregates: first group by
(week, id) -- which collapses a busy user's or message's rows map-side -- then
count per week.  When the input comes straight from the ``uuid`` join of
``message_status``, the (week, uuid) level reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.functions.timeparts import seconds_between, week_key, week_label, whole_units_between
from chatledger.operators.lifecycle import KNOWN_STATUSES, explode_statuses
from chatledger.operators.pairs import epoch_micros
from chatledger.operators.ranking import next_value_within_key

USERS_SINCE = "2023-07-01"
DELIVERY_SINCE = "2024-01-01"


def _on_or_after_date(ts: str, since: str) -> Column:
    return F.to_date(F.col(ts)) >= F.lit(since).cast("date")


def _on_or_after(ts: str, since: str) -> Column:
    return F.col(ts) >= F.lit(since).cast("timestamp_ntz")


def contact_user() -> Column:
    """The user a message row concerns: sender if inbound, recipient if outbound, else NULL."""
    d = F.col("direction")
    return (F.when(d == "inbound", F.col("masked_from_addr"))
            .when(d == "outbound", F.col("masked_addressees")))


def weekly_users(ms: DataFrame, since: str = USERS_SINCE) -> DataFrame:
    """Per week: ``total_users`` in contact with the bot and ``active_users`` who wrote to it.

    Rows whose insert *date* is on or after ``since``.  Total counts distinct
    non-NULL users (inbound senders and outbound recipients together); active
    counts distinct non-NULL inbound senders.  A week holding only other
    directions still gets a row, with both counts 0.
    """
    rows = ms.where(_on_or_after_date("inserted_at", since)).select(
        week_label("inserted_at").alias("week"),
        contact_user().alias("user"),
        ((F.col("direction") == "inbound") & F.col("masked_from_addr").isNotNull()).alias("_active"),
    )
    per_user = rows.groupBy("week", "user").agg(F.max(F.col("_active").cast("int")).alias("_active"))
    return per_user.groupBy("week").agg(
        F.count("user").alias("total_users"),
        F.coalesce(F.sum(F.when(F.col("user").isNotNull(), F.col("_active"))), F.lit(0)).cast("long").alias("active_users"),
    )


def activation_rate(ms: DataFrame, since: str = USERS_SINCE) -> DataFrame:
    """:func:`weekly_users` plus ``activation_rate`` = active / total (NULL when total is 0)."""
    users = weekly_users(ms, since)
    return users.withColumn(
        "activation_rate",
        F.try_divide(F.col("active_users").cast("double"), F.col("total_users").cast("double")),
    )


def user_weekly_activity(messages: DataFrame, since: str = USERS_SINCE) -> DataFrame:
    """Per week and user: distinct inbound and outbound message ids of that user."""
    d = F.col("direction")
    rows = messages.where(_on_or_after_date("inserted_at", since) & d.isin("inbound", "outbound")).select(
        week_label("inserted_at").alias("week"),
        contact_user().alias("user"),
        "uuid",
        (d == "inbound").alias("_in"),
    ).where(F.col("user").isNotNull())
    per_msg = rows.groupBy("week", "user", "uuid").agg(
        F.max(F.col("_in").cast("int")).alias("_in"), F.max((~F.col("_in")).cast("int")).alias("_out")
    )
    return per_msg.groupBy("week", "user").agg(
        F.sum("_in").cast("long").alias("inbound_messages"),
        F.sum("_out").cast("long").alias("outbound_messages"),
    )


def _sent_outbound(ms: DataFrame, since: str) -> DataFrame:
    return ms.where(
        (F.col("direction") == "outbound") & _on_or_after("inserted_at", since) & F.col("sent_at").isNotNull()
    )


def weekly_read_rate(ms: DataFrame, since: str = DELIVERY_SINCE, exclude_failed: bool = False) -> DataFrame:
    """Per week key: distinct read ids over distinct ids among sent outbound messages.

    "Sent" only means ``sent_at`` is set, so a message that was sent and then
    failed stays in the denominator unless ``exclude_failed``.  NULL when a
    week has no ids.  Column ``read_msgs_of_non_failed``.
    """
    rows = _sent_outbound(ms, since)
    if exclude_failed:
        rows = rows.where(F.col("failed_at").isNull())
    per_id = rows.groupBy(week_key("inserted_at").alias("week"), "uuid").agg(
        F.max(F.col("read_at").isNotNull().cast("int")).alias("_read")
    )
    return per_id.groupBy("week").agg(
        F.try_divide(F.sum("_read").cast("double"), F.count("uuid").cast("double")).alias("read_msgs_of_non_failed")
    )


def read_latency_histogram(ms: DataFrame, start: str = "sent_at", end: str = "read_at") -> DataFrame:
    """Distinct outbound ids per whole hour (truncated toward zero) from ``start`` to ``end``.

    No date cut-off; negative gaps stay (a resend after the read).
    Columns ``time_gap``, ``messages``.
    """
    rows = ms.where((F.col("direction") == "outbound") & F.col(start).isNotNull() & F.col(end).isNotNull())
    per_id = rows.select(whole_units_between("HOUR", start, end).alias("time_gap"), "uuid").distinct()
    return per_id.groupBy("time_gap").agg(F.count("uuid").alias("messages"))


def weekly_status_counts(ms: DataFrame, since: str = DELIVERY_SINCE) -> DataFrame:
    """Distinct outbound ids per week key and reached status (``week, status, message_count``)."""
    exploded = explode_statuses(ms, since)
    per_id = exploded.select("week", F.col("status_label").alias("status"), "uuid").distinct()
    return per_id.groupBy("week", "status").agg(F.count("uuid").alias("message_count"))


def quick_analytics(ms: DataFrame, since: str = DELIVERY_SINCE) -> DataFrame:
    """The three delivery metrics in one table, tagged ``'1'``, ``'2'``, ``'3'``.

    The value column is named ``read_msgs_of_non_failed`` in all three; for
    tag ``'2'`` the ``week`` column holds the latency in hours.  All three are counted in one pass: every message
    gives an entry for each count that it belongs to, so ``ms`` is computed once.
    """
    def entry(query_type: str, week: Column, status: str, read: Column, counts: Column) -> Column:
        return F.when(counts, F.struct(F.lit(query_type).alias("query_type"), week.cast("long").alias("week"), F.lit(status).alias("status"), read.cast("int").alias("_read")))

    recent, key = _on_or_after("inserted_at", since), week_key("inserted_at")
    sent, read = F.col("sent_at").isNotNull(), F.col("read_at").isNotNull()
    entries = F.array_compact(F.array(
        entry("1", key, "", read, recent & sent), entry("2", whole_units_between("HOUR", "sent_at", "read_at"), "", F.lit(None), sent & read),
        *[entry("3", key, s, F.lit(None), recent & F.col(f"{s}_at").isNotNull()) for s in KNOWN_STATUSES]))
    feed = ["query_type", "week", "status"]
    per_id = ms.where(F.col("direction") == "outbound").select("uuid", F.inline(entries)).groupBy("uuid", *feed).agg(F.max("_read").alias("_read"))
    ids = F.count("uuid").cast("double")
    value = F.when(F.col("query_type") == "1", F.try_divide(F.sum("_read").cast("double"), ids)).otherwise(ids)
    return per_id.groupBy(*feed).agg(value.alias("read_msgs_of_non_failed"))


def weekly_user_sketches(ms: DataFrame, since: str = USERS_SINCE, lg_config_k: int = 14) -> DataFrame:
    """Per week, mergeable HyperLogLog sketches of the contact users and of the active users.

    The sketches (DataSketches HLL, binary) can be stored and combined later
    with ``hll_union_agg`` -- across weeks, or with newer data -- without
    re-reading the messages.
    """
    rows = ms.where(_on_or_after_date("inserted_at", since)).select(
        week_label("inserted_at").alias("week"),
        # Sketches leave out empty strings, so each address gets a first letter.
        F.concat(F.lit("a"), contact_user()).alias("user"),
        F.when(F.col("direction") == "inbound", F.concat(F.lit("a"), F.col("masked_from_addr"))).alias("_active_user"),
    )
    return rows.groupBy("week").agg(
        F.hll_sketch_agg("user", lg_config_k).alias("total_sketch"),
        F.hll_sketch_agg("_active_user", lg_config_k).alias("active_sketch"),
    )


def approx_weekly_users(ms: DataFrame, since: str = USERS_SINCE, lg_config_k: int = 14) -> DataFrame:
    """:func:`weekly_users` estimated from per-week HyperLogLog sketches.

    With ``lg_config_k`` = 14 the relative standard error is about 0.8%; small
    counts are kept exactly and a count of 0 stays 0.  Sketches have a fixed
    size and merge map-side, so no per-user rows are shuffled.
    """
    sketches = weekly_user_sketches(ms, since, lg_config_k)
    return sketches.select(
        "week",
        F.coalesce(F.hll_sketch_estimate("total_sketch"), F.lit(0)).cast("double").alias("total_users"),
        F.coalesce(F.hll_sketch_estimate("active_sketch"), F.lit(0)).cast("double").alias("active_users"),
    )


def read_latency_quantiles(ms: DataFrame, since: str = DELIVERY_SINCE, accuracy: int = 10000) -> DataFrame:
    """Per week key: number of read messages and approximate median / 90th percentile latency.

    Latency is ``read_at - sent_at`` in seconds (fractions kept, negatives
    allowed), one value per distinct uuid.  ``percentile_approx`` keeps a
    bounded-size summary per week with rank error at most ``1/accuracy``.
    """
    rows = _sent_outbound(ms, since).where(F.col("read_at").isNotNull())
    per_id = rows.select(
        week_key("inserted_at").alias("week"), "uuid", seconds_between("sent_at", "read_at").alias("gap")
    ).distinct()
    q = F.percentile_approx("gap", [0.5, 0.9], accuracy)
    return per_id.groupBy("week").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q")).select(
        "week", "messages", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p90_seconds")
    )


def delivery_funnel_by_line(ms: DataFrame, since: str = DELIVERY_SINCE) -> DataFrame:
    """Per bot line (outbound sender) and week key: distinct outbound ids sent, delivered and read.

    ``messages`` counts all distinct outbound ids of the line that week; the
    stage columns count those whose status time is set.
    """
    rows = ms.where((F.col("direction") == "outbound") & _on_or_after("inserted_at", since)).select(
        F.col("masked_from_addr").alias("line"), week_key("inserted_at").alias("week"), "uuid",
        F.col("sent_at").isNotNull().cast("int").alias("_s"),
        F.col("delivered_at").isNotNull().cast("int").alias("_d"),
        F.col("read_at").isNotNull().cast("int").alias("_r"),
    )
    per_id = rows.groupBy("line", "week", "uuid").agg(F.max("_s").alias("_s"), F.max("_d").alias("_d"),
                                                       F.max("_r").alias("_r"))
    return per_id.groupBy("line", "week").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("_s").cast("long").alias("sent"),
        F.sum("_d").cast("long").alias("delivered"),
        F.sum("_r").cast("long").alias("read"),
    )


def status_record_lag(statuses: DataFrame) -> DataFrame:
    """Status rows per exact status value and record lag (``inserted_at - timestamp``, log2 seconds bucket).

    ``lag_bucket`` is 0 for lags under 1 s, k for lags in [2^(k-1), 2^k) s, and
    -1 for rows recorded before their event time; rows without a timestamp are skipped.
    """
    lag = seconds_between("timestamp", "inserted_at")
    bucket = (F.when(lag < 0, F.lit(-1))
              .when(lag < 1, F.lit(0))
              .otherwise(F.floor(F.log2(lag)).cast("int") + 1))
    return (
        statuses.where(F.col("timestamp").isNotNull())
        .groupBy("status", bucket.cast("long").alias("lag_bucket"))
        .agg(F.count(F.lit(1)).alias("rows"), F.max(lag).alias("max_lag_seconds"))
    )


def weekly_failure_rate(ms: DataFrame, since: str = DELIVERY_SINCE) -> DataFrame:
    """Per bot line and week key: sent outbound ids, how many of them failed, and the share.

    "Sent" means ``sent_at`` is set, as for the read rate; a failure is a set
    ``failed_at``.  ``failure_rate`` is NULL for a week without ids.
    """
    rows = _sent_outbound(ms, since).select(
        F.col("masked_from_addr").alias("line"), week_key("inserted_at").alias("week"), "uuid",
        F.col("failed_at").isNotNull().cast("int").alias("_f"),
    )
    per_id = rows.groupBy("line", "week", "uuid").agg(F.max("_f").alias("_f"))
    return per_id.groupBy("line", "week").agg(
        F.count(F.lit(1)).alias("sent"),
        F.sum("_f").cast("long").alias("failed"),
    ).withColumn("failure_rate", F.try_divide(F.col("failed").cast("double"), F.col("sent").cast("double")))


def reply_latency_histogram(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Outbound messages per whole hour until the user's next reply in the same conversation.

    A conversation is (bot line, user): an outbound message goes from the
    line to the user, a reply is an inbound message from that user to that
    line recorded strictly later.  ``reply_hours`` is the gap to the first
    such reply in whole hours truncated toward zero, NULL when the user never
    replied or an address is missing; ``messages`` counts distinct outbound ids.
    """
    d = F.col("direction")
    outbound = (d == "outbound")
    known = F.col("inserted_at").isNotNull() & F.col("masked_from_addr").isNotNull() & F.col("masked_addressees").isNotNull()
    unknown = messages.where(outbound & F.col("inserted_at").isNotNull() & ~known).select("uuid", F.lit(None).cast("long").alias("reply_hours"))
    events = messages.where(d.isin("inbound", "outbound") & known).select(
        "uuid", "inserted_at", outbound.alias("_out"),
        F.when(outbound, F.concat_ws("\u0000", "masked_from_addr", "masked_addressees"))
        .otherwise(F.concat_ws("\u0000", "masked_addressees", "masked_from_addr")).alias("_conversation"),
        epoch_micros(F.col("inserted_at")).alias("_t"),
    ).withColumn("_reply_t", F.when(~F.col("_out"), F.col("_t")))
    answered = next_value_within_key(events, "_conversation", "_t", "_reply_t", partitions, "_next_reply")
    gaps = answered.where(F.col("_out")).select(
        "uuid", F.when(F.col("_next_reply").isNotNull(),
                       F.floor((F.col("_next_reply") - F.col("_t")) / F.lit(3_600_000_000))).cast("long").alias("reply_hours"))
    return gaps.unionByName(unknown).distinct().groupBy("reply_hours").agg(F.count(F.lit(1)).alias("messages"))
