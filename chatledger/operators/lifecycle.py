"""Message lifecycle: pivot the status log and attach status times to messages.

The status log holds one row per provider event, and a status can repeat for
one message.  ``latest_status_times`` collapses it to one row per message id
with the latest event time of each known status; ``message_status`` left-joins
that pivot to the message rows, keeping every message row (repeats included).

Plan shape: the pivot is a partial + final hash aggregate with one shuffle on
``message_uuid``; the join then only shuffles the message side, because the
aggregate output is already hash-partitioned on the join key.  Status rows
that cannot set any time (unknown status, NULL timestamp) are filtered at the
Parquet scan before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatledger.functions.timeparts import week_key
from chatledger.operators.ranking import rank_within_key

# The five status values the pipeline knows, in lifecycle order.
KNOWN_STATUSES = ("sent", "delivered", "read", "failed", "deleted")
# Statuses used by the order checks (``failed`` plays no part there).
ORDER_STATUSES = ("sent", "delivered", "read", "deleted")

LATEST_COLUMNS = tuple(f"{s}_at" for s in KNOWN_STATUSES)
FIRST_COLUMNS = tuple(f"{s}_time" for s in ORDER_STATUSES)


def latest_status_times(statuses: DataFrame) -> DataFrame:
    """One row per ``message_uuid``: latest ``timestamp`` of each known status.

    Matching is exact (``'Delivered'`` is not ``'delivered'``).  Ids whose rows
    all carry unknown or NULL statuses still get a row of NULLs.  Repeated
    rows change nothing, and ``inserted_at`` plays no part.
    """
    status, ts = F.col("status"), F.col("timestamp")
    return statuses.groupBy("message_uuid").agg(
        *[F.max(F.when(status == s, ts)).alias(f"{s}_at") for s in KNOWN_STATUSES]
    )


def first_status_times(statuses: DataFrame) -> DataFrame:
    """One row per ``message_uuid``: earliest ``inserted_at`` of sent, delivered, read, deleted.

    This is the record time, not the event time, and it is the basis of the
    lifecycle order checks.
    """
    status, rec = F.col("status"), F.col("inserted_at")
    return statuses.groupBy("message_uuid").agg(
        *[F.min(F.when(status == s, rec)).alias(f"{s}_time") for s in ORDER_STATUSES]
    )


def settable_statuses(statuses: DataFrame) -> DataFrame:
    """Status rows that can set a time in ``message_status``: a known status with a timestamp."""
    return statuses.where(F.col("status").isin(*KNOWN_STATUSES) & F.col("timestamp").isNotNull())


def message_status(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Every message row plus ``sent_at .. deleted_at`` (NULL where no status).

    The row count equals the message table's; orphan statuses are dropped and
    all message columns pass through unchanged.
    """
    pivot = latest_status_times(settable_statuses(statuses))
    joined = messages.join(pivot, messages["uuid"] == pivot["message_uuid"], "left")
    return joined.select(*[messages[c] for c in messages.columns], *[pivot[c] for c in LATEST_COLUMNS])


def explode_statuses(ms: DataFrame, since: str = "2024-01-01") -> DataFrame:
    """One row per reached status of each outbound message inserted on or after ``since``.

    Columns ``week`` (week key of the *message's* insert date), ``uuid``,
    ``status_label`` and ``timestamp_value``.  Repeated message rows repeat
    their output rows.
    """
    entries = F.array(*[
        F.struct(F.lit(s).alias("status_label"), F.col(f"{s}_at").alias("timestamp_value"))
        for s in KNOWN_STATUSES
    ])
    return (
        ms.where((F.col("direction") == "outbound") & (F.col("inserted_at") >= F.lit(since).cast("timestamp_ntz")))
        .select(week_key("inserted_at").alias("week"), "uuid", F.inline(entries))
        .where(F.col("timestamp_value").isNotNull())
    )


def rank_statuses(statuses: DataFrame) -> DataFrame:
    """Arrival rank of every status row within its message (ties share a rank, then skip).

    ``rank`` = 1 + number of rows of the same message with a strictly earlier
    ``inserted_at``.  Computed without a per-message window: count rows per
    (message, record time), then add the counts of earlier record times.
    See :func:`chatledger.operators.ranking.rank_within_key`.
    """
    return rank_within_key(statuses.select("message_uuid", "status", "inserted_at"), "message_uuid", "inserted_at")


def delivered_first(statuses: DataFrame) -> DataFrame:
    """Rows of :func:`rank_statuses` with rank 1 and status ``'delivered'``.

    Rank 1 means the row's ``inserted_at`` equals the earliest of its message,
    so this is a join to per-message minima (a skew-proof partial aggregate)
    rather than a full ranking.  Ties with ``sent`` at the earliest time are
    returned; repeated rows are returned as often as they occur.
    """
    earliest = statuses.groupBy("message_uuid").agg(F.min("inserted_at").alias("first_inserted_at"))
    delivered = statuses.where(F.col("status") == "delivered").select("message_uuid", "status", "inserted_at")
    return (
        delivered.join(earliest, "message_uuid")
        .where(F.col("inserted_at") == F.col("first_inserted_at"))
        .select("message_uuid", "status", "inserted_at", F.lit(1).cast("long").alias("rank"))
    )


def rank_statuses_window(statuses: DataFrame) -> DataFrame:
    """Window formulation of :func:`rank_statuses` with ``rank()`` over each message.

    Correct, but one message's rows all land in one task; kept for tests.
    """
    w = Window.partitionBy("message_uuid").orderBy("inserted_at")
    return statuses.select("message_uuid", "status", "inserted_at", F.rank().over(w).cast("long").alias("rank"))
