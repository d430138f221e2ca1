"""Repeated messages: the id set, the duplicate flag and reports over repeat pairs.

``is_duplicate`` keeps the stored table's original polarity: the *later* copy
of a message gets FALSE, and originals, unique messages and rows without text
get TRUE.  ``is_repeat`` is its plain-polarity negation (TRUE for the later
copy) and is the column to use in new code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatledger.functions.timeparts import week_label, whole_units_between
from chatledger.operators.components import connected_components
from chatledger.operators.pairs import near_in_conversation, similar_pairs
from chatledger.operators.updates import add_column_if_missing, backfill_nulls, update_where


def repeated_message_ids(pairs: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Distinct later-side ids (``uuid``) of pairs scoring at least ``threshold``."""
    return (
        pairs.where(F.col("similarity") >= F.lit(threshold))
        .select(F.col("uuid_2").alias("uuid"))
        .distinct()
    )


def find_repeats(messages: DataFrame, within_seconds: int = 600, threshold: float = 1.0) -> DataFrame:
    """Ids (``uuid``) of messages that repeat an earlier one; only a ``threshold`` below 1 needs all pairs scored."""
    if threshold == 1.0:
        return repeated_copies(messages, within_seconds)
    return repeated_message_ids(similar_pairs(messages, within_seconds), threshold)


def repeated_copies(messages: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Ids of messages with the words of an earlier one, found without building pairs.

    Messages with the same conversation and words are cut into stretches as long as the window.  An earlier message that is
    close enough is either in the same stretch, or among the last of the one before.  Each message needs to know just the
    least and greatest id there: if one of them isn't its own, it is a repeat.  Both windows only grow from row to
    row, so a burst of equal texts takes time in proportion to its length.
    """
    width = (within_seconds + 1) * 1_000_000
    keys = ["masked_from_addr", "masked_addressees", "span"]
    rows = near_in_conversation(messages, within_seconds)
    # In the next stretch a message counts up to the last moment at which it is still close enough.
    own, before = (F.struct((F.col("stretch") + i).alias("stretch"), (F.col("at") + i * (width - 1)).alias("at"), F.lit(i == 0).alias("own")) for i in (0, 1))
    rows = rows.select("uuid", *keys, "words", F.inline(F.array(own, before)))
    stretch = Window.partitionBy(*keys, "words", "stretch")
    earlier = stretch.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    close = stretch.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    other = [f(F.when(role, F.col("uuid"))).over(window) != F.col("uuid") for window, role in ((earlier, F.col("own")), (close, ~F.col("own"))) for f in (F.min, F.max)]
    marked = rows.select("uuid", "own", F.exists(F.array(*other), lambda differs: F.coalesce(differs, F.lit(False))).alias("repeats"))
    return marked.where("own AND repeats").select("uuid").distinct()


def apply_duplicate_flag(df: DataFrame, repeated_ids: DataFrame, column: str = "is_duplicate") -> DataFrame:
    """Set FALSE where ``uuid`` is a repeated id and keep other values; then fill NULLs with TRUE.

    The three table updates -- add the column if missing, mark the repeats,
    backfill the rest -- compose into one pass.  The id set is joined on
    ``uuid``; when ``df`` is itself the output of a join on ``uuid`` the
    planner reuses that partitioning and shuffles only the id set.
    Adds ``is_repeat`` = NOT ``column``.
    """
    base = df.drop("is_repeat") if "is_repeat" in df.columns else df
    flagged = add_column_if_missing(base, column, "boolean")
    flagged = update_where(flagged, repeated_ids.select("uuid"), "uuid", column, False)
    flagged = backfill_nulls(flagged, column, True)
    return flagged.withColumn("is_repeat", ~F.col(column))


def duplicate_gap_histogram(copy_pairs: DataFrame) -> DataFrame:
    """Pairs per whole-minute gap (``gap_minutes``, ``cnt``), ascending."""
    gap = whole_units_between("MINUTE", "time_1", "time_2")
    return (
        copy_pairs.groupBy(gap.alias("gap_minutes"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy("gap_minutes")
    )


def duplicate_rate_by_week(messages: DataFrame, repeated_ids: DataFrame) -> DataFrame:
    """Per ``'YYYY-WW'`` week: distinct ids, how many repeat an earlier message, and the share.

    The id set is joined first (on ``uuid``), so the following per-(week,
    uuid) de-duplication reuses that partitioning.
    """
    marks = repeated_ids.select(F.col("uuid").alias("_rid"), F.lit(1).alias("_rep"))
    rows = messages.select(week_label("inserted_at").alias("week"), "uuid")
    marked = rows.join(marks, rows["uuid"] == marks["_rid"], "left").select(
        "week", "uuid", F.coalesce(F.col("_rep"), F.lit(0)).alias("_rep")
    )
    per_id = marked.groupBy("week", "uuid").agg(F.max("_rep").alias("_rep"))
    return per_id.groupBy("week").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("_rep").cast("long").alias("repeats"),
    ).select(
        "week", "messages", "repeats",
        F.try_divide(F.col("repeats").cast("double"), F.col("messages").cast("double")).alias("repeat_share"),
    )


def duplicate_chains(messages: DataFrame, copy_pairs: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Chains of copies: connected components of the repeat-pair graph.

    One row per uuid in any pair: ``chain_id`` is the smallest uuid of its
    component, ``chain_size`` the component's size, ``first_at``/``last_at``
    the least and greatest ``inserted_at`` over all message rows of the
    component.  A chain can outlast the ten-minute window of its pairs.
    """
    edges = copy_pairs.select(F.col("uuid_1").alias("src"), F.col("uuid_2").alias("dst"))
    labels = connected_components(edges, checkpoint=checkpoint)  # node, component
    times = messages.groupBy("uuid").agg(F.min("inserted_at").alias("_first"), F.max("inserted_at").alias("_last"))
    with_times = labels.join(times, labels["node"] == times["uuid"], "left")
    per_chain = with_times.groupBy("component").agg(
        F.count(F.lit(1)).alias("chain_size"),
        F.min("_first").alias("first_at"),
        F.max("_last").alias("last_at"),
    )
    return labels.join(per_chain, "component").select(
        F.col("node").alias("uuid"),
        F.col("component").alias("chain_id"),
        F.col("chain_size").cast("long"),
        "first_at", "last_at",
    )
