"""Time-bounded self-join: pairs of messages in one conversation close in time.

A pair is two message rows ``a``, ``b`` with equal conversation keys (exact;
NULL matches nothing), different ``uuid``, ``a.inserted_at < b.inserted_at``
and at most ``within_seconds`` *whole* seconds between them (truncated toward
zero, so 600.9 s is within 600).  Side 1 is the earlier message.  Every pair of
rows counts, so a repeated row repeats its pairs.

Joining on the conversation keys alone would compare every two messages of a
conversation across its whole history, and a busy conversation would land in
one task.  Instead each message gets a time bucket of ``within_seconds + 1``
seconds; any qualifying ``b`` lies in ``a``'s bucket or the next one.  The
earlier side is exploded to those two buckets and the join is an equi-join on
(keys, bucket) with the exact conditions as a residual filter, so the shuffle
is spread over conversations *and* time and every pair is produced once.

Scores are computed after the join, from the two texts of each pair: most
messages never pair, so tokenizing before the join would mostly widen the
shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatledger.functions.similarity import jaccard, word_set
from chatledger.functions.timeparts import micros_between, whole_units_between

PAIR_COLUMNS = ("uuid_1", "uuid_2", "content_1", "content_2", "similarity", "time_1", "time_2")
_EPOCH = "1970-01-01 00:00:00"


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` (time-zone independent)."""
    return micros_between(F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def candidate_pairs(messages: DataFrame, keys: Sequence[str], within_seconds: int,
                    require_content: bool = True) -> DataFrame:
    """Unscored pairs: ``uuid_1, uuid_2, content_1, content_2, time_1, time_2``."""
    if within_seconds < 0:
        raise ValueError("within_seconds must be >= 0")
    keys = list(keys)
    cond = F.col("inserted_at").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    if require_content:
        cond = cond & F.col("content").isNotNull()
    width_us = (int(within_seconds) + 1) * 1_000_000
    base = (
        messages.where(cond)
        .select("uuid", *keys, "content", "inserted_at")
        .withColumn("_bucket", F.floor(epoch_micros(F.col("inserted_at")) / F.lit(width_us)))
    )
    earlier = base.select(
        *[F.col(k) for k in keys],
        F.col("uuid").alias("uuid_1"), F.col("content").alias("content_1"), F.col("inserted_at").alias("time_1"),
        F.explode(F.array(F.col("_bucket"), F.col("_bucket") + 1)).alias("_bucket"),
    )
    later = base.select(
        *[F.col(k) for k in keys],
        F.col("uuid").alias("uuid_2"), F.col("content").alias("content_2"), F.col("inserted_at").alias("time_2"),
        "_bucket",
    )
    joined = earlier.join(later, on=[*keys, "_bucket"], how="inner").where(
        (F.col("uuid_1") != F.col("uuid_2"))
        & (F.col("time_1") < F.col("time_2"))
        & (whole_units_between("SECOND", "time_1", "time_2") <= F.lit(within_seconds))
    )
    return joined.select("uuid_1", "uuid_2", "content_1", "content_2", "time_1", "time_2")


def scored_pairs(messages: DataFrame, keys: Sequence[str], within_seconds: int,
                 scorer: str = "word", require_content: bool = True) -> DataFrame:
    """Pairs with ``similarity`` under ``scorer``, in the standard pair columns."""
    pairs = candidate_pairs(messages, keys, within_seconds, require_content)
    return pairs.select(
        "uuid_1", "uuid_2", "content_1", "content_2",
        jaccard("content_1", "content_2", scorer).alias("similarity"),
        "time_1", "time_2",
    )


def similar_pairs(messages: DataFrame, within_seconds: int = 600, scorer: str = "word") -> DataFrame:
    """Pairs between the same sender and recipient within ten minutes, word-scored.

    Both texts must be non-NULL; direction plays no part.
    """
    return scored_pairs(messages, ("masked_from_addr", "masked_addressees"), within_seconds, scorer)


def near_in_conversation(messages: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Messages with text that have another one close enough in their conversation, with a digest of their ``words``.

    Conversations are cut into ``span``s of some hours, and a message that reaches into the next span stands there as well,
    with ``own`` FALSE.  So any two close messages meet in the later one's span.  All that follows can group by conversation,
    span and further columns without moving the texts again.  Only the texts that are left are taken apart into words.
    """
    width = (within_seconds + 1) * 1_000_000
    keys = ["masked_from_addr", "masked_addressees"]
    at = epoch_micros(F.col("inserted_at"))
    first, last = (F.floor((at + reach) / (24 * width)) for reach in (0, width - 1))
    rows = messages.where(" AND ".join(f"{c} IS NOT NULL" for c in [*keys, "content", "inserted_at"])).select(
        "uuid", *keys, "content", "inserted_at", F.explode(F.array_distinct(F.array(first, last))).alias("span"))
    in_order = Window.partitionBy(*keys, "span").orderBy("inserted_at")
    timed = rows.withColumns({"before": F.lag("inserted_at").over(in_order), "after": F.lead("inserted_at").over(in_order)})
    return timed.where((at - epoch_micros(F.col("before")) < width) | (epoch_micros(F.col("after")) - at < width)).select(
        "uuid", *keys, "content", "inserted_at", at.alias("at"), "span", (F.col("span") == first).alias("own"),
        F.floor(at / width).alias("stretch"), F.md5(word_set("content").cast("binary")).alias("words"))


def copy_pairs(messages: DataFrame, within_seconds: int = 600) -> DataFrame:
    """The rows of :func:`similar_pairs` with a word score of exactly 1.

    Each text near another one is taken apart once, and only messages with the same words are paired.
    """
    rows = near_in_conversation(messages, within_seconds)
    same = ["masked_from_addr", "masked_addressees", "span", "words", "stretch"]
    earlier, later = (
        frame.select(*same[:-1], stretch.alias("stretch"), *[F.col(c).alias(f"{name}_{side}") for c, name in (("uuid", "uuid"), ("content", "content"), ("inserted_at", "time"))])
        for frame, stretch, side in ((rows, F.explode(F.array(F.col("stretch"), F.col("stretch") + 1)), 1), (rows.where("own"), F.col("stretch"), 2)))
    close = (F.col("uuid_1") != F.col("uuid_2")) & (F.col("time_1") < F.col("time_2")) & (whole_units_between("SECOND", "time_1", "time_2") <= within_seconds)
    return earlier.join(later, same).where(close).withColumn("similarity", F.lit(1.0)).select(*PAIR_COLUMNS)


def inbound_bigram_pairs(messages: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Inbound pairs from the same sender within a minute, scored by character bigrams.

    Recipients may differ and NULL text is kept (it scores as empty text).
    """
    inbound = messages.where(F.col("direction") == "inbound")
    return scored_pairs(inbound, ("masked_from_addr",), within_seconds, "bigram", require_content=False)


def fuzzy_inbound_duplicates(messages: DataFrame, within_seconds: int = 60, threshold: float = 0.8) -> DataFrame:
    """Inbound messages a user repeated to the same line within a minute, word score >= ``threshold``."""
    inbound = messages.where(F.col("direction") == "inbound")
    pairs = scored_pairs(inbound, ("masked_from_addr", "masked_addressees"), within_seconds, "word")
    return pairs.where(F.col("similarity") >= F.lit(threshold))


def pair_scores_both(messages: DataFrame, within_seconds: int = 600) -> DataFrame:
    """The ten-minute pairs with both the word and the character-bigram score."""
    pairs = candidate_pairs(messages, ("masked_from_addr", "masked_addressees"), within_seconds)
    return pairs.select(
        "uuid_1", "uuid_2", "content_1", "content_2",
        jaccard("content_1", "content_2", "word").alias("word_similarity"),
        jaccard("content_1", "content_2", "bigram").alias("bigram_similarity"),
        "time_1", "time_2",
    )


def similarity_band(pairs: DataFrame, low: float | None = None, high: float | None = None,
                    low_inclusive: bool = False, high_inclusive: bool = False,
                    column: str = "similarity") -> DataFrame:
    """Pairs whose score lies in a range, e.g. (0.5, 1) or [0.6, 1)."""
    s = F.col(column)
    cond = F.lit(True)
    if low is not None:
        cond = cond & ((s >= low) if low_inclusive else (s > low))
    if high is not None:
        cond = cond & ((s <= high) if high_inclusive else (s < high))
    return pairs.where(cond)


def most_similar_first(pairs: DataFrame, column: str = "similarity") -> DataFrame:
    """Report order: highest score first, ties by the two ids."""
    return pairs.orderBy(F.col(column).desc(), F.col("uuid_1"), F.col("uuid_2"))
