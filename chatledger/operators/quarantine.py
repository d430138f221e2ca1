"""Split the raw tables into clean rows and rejected rows with a reason.

Equal rows are counted, not compared, so a row repeated any number of times is no burden for one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.operators.lifecycle import KNOWN_STATUSES

DIRECTIONS = ("inbound", "outbound")
#: Copies of a row that are made at once.
_COPIES = 10_000


def _counted(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def _with_copies(df: DataFrame, reason: Column, repeated: str) -> DataFrame:
    """Each counted row as often as it occurred; where ``reason`` is null, all but the first are ``repeated``."""
    blocks = df.withColumn("_reason", reason).withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / _COPIES))))
    first = F.col("_block") * _COPIES
    rows = blocks.withColumn("_copy", F.explode(F.sequence(first, F.least(first + _COPIES, F.col("_n")) - 1)))
    return rows.withColumn("reason", F.coalesce("_reason", F.when(F.col("_copy") > 0, repeated))).drop("_n", "_reason", "_block", "_copy")


def checked_messages(messages: DataFrame) -> DataFrame:
    """Every message row with its ``reason`` for rejection, null for clean rows: ``invalid direction`` or ``repeated row``."""
    valid = F.coalesce(F.col("direction").isin(*DIRECTIONS), F.lit(False))
    return _with_copies(_counted(messages), F.when(~valid, "invalid direction"), "repeated row")


def checked_statuses(statuses: DataFrame, messages: DataFrame) -> DataFrame:
    """Every status row with its ``reason``: ``invalid status``, ``unknown message`` or ``repeated status``; null for clean rows.

    Of the rows that agree in message, status and record time, one with the latest ``timestamp`` is clean.
    """
    key = ["message_uuid", "status", "inserted_at"]
    others = F.struct("timestamp", *[c for c in statuses.columns if c not in [*key, "timestamp"]])
    known = messages.select(F.col("uuid").alias("message_uuid"), F.lit(True).alias("_known")).where("message_uuid IS NOT NULL").distinct()
    rows = _counted(statuses).join(known, "message_uuid", "left").withColumn("_others", others)
    latest = rows.groupBy(*key).agg(F.max("_others").alias("_latest")).select(*[F.col(c).alias(f"_{c}") for c in key], "_latest")
    rows = rows.join(latest, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
    valid = F.coalesce(F.col("status").isin(*KNOWN_STATUSES), F.lit(False))
    reason = F.when(~valid, "invalid status").when(F.col("_known").isNull(), "unknown message").when(~F.col("_others").eqNullSafe(F.col("_latest")), "repeated status")
    return _with_copies(rows, reason, "repeated status").select(*statuses.columns, "reason")
