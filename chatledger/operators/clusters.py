"""Texts of nearly the same words, found without comparing every two of them.

Two sets of words whose Jaccard score is at least ``t`` differ in few words, so they share one of their first words in any
order common to all sets, if "first" covers ``n - ceil(t * n) + 1`` of ``n`` words (Bayardo, Ma and Srikant, WWW 2007).
With rare words first, few sets meet at each word.  Sets of too different sizes never meet either, nor do those whose
remaining words can't add up to the score.  Where many sets still meet at one word, they are split into pieces and each
piece meets each other one in a task of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.functions.similarity import unicode_tokens
from chatledger.operators.components import connected_components
from chatledger.sources import catalog

#: A word in more than one of this many sets counts as common; there are at most this many times the mean set size.
COMMON = 1_000
#: Sets that meet at one word in one piece.
PER_PIECE = 2_000
# Keeps products such as 0.8 * 15 from ending up just above the whole number they stand for.
_ROUNDING = 1e-9


def _first_words(sets: DataFrame, alike: float) -> DataFrame:
    """``set_id, size, place, word`` for the words by which a set can be found, rare ones first."""
    words = sets.select("set_id", F.size("words").alias("size"), F.explode("words").alias("word"))
    common = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > math.ceil(sets.count() / COMMON))
    # So few words are common that every task can hold them.
    ranked = words.join(F.broadcast(common), "word", "left").groupBy("set_id", "size").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("ranked"))
    needed = F.col("size") - F.ceil(F.col("size") * alike - _ROUNDING).cast("int") + 1
    return ranked.select("set_id", "size", F.posexplode(F.slice("ranked.word", F.lit(1), needed)).alias("place", "word"))


def alike_pairs(sets: DataFrame, alike: float = 0.8) -> DataFrame:
    """``a, b``: ids of any two of the distinct, non-empty ``sets`` (``set_id, words``) with a Jaccard score of at least ``alike``."""
    first = catalog.checkpoint(_first_words(sets, alike))
    # Sizes in one band, or in neighbouring ones, are those that can still reach the score.
    band = F.floor(F.log(F.col("size").cast("double")) / math.log(1 / alike))
    keyed = first.withColumn("band", band)
    pieces = keyed.groupBy("word", "band").agg(F.ceil(F.count(F.lit(1)) / PER_PIECE).cast("int").alias("pieces")).where("pieces > 1")
    keyed = keyed.withColumn("piece_key", F.pmod(F.xxhash64("set_id"), F.lit(2**31)))

    def split(rows: DataFrame) -> DataFrame:
        return rows.join(pieces, ["word", "band"], "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))

    def side(rows: DataFrame, name: str, piece: Column) -> DataFrame:
        return split(rows).select("word", "band", piece.alias("piece"), *[F.col(c).alias(f"{c}_{name}") for c in ("set_id", "size", "place")])

    smaller = side(keyed, "a", (F.col("piece_key") % F.col("pieces")).cast("int"))
    larger = side(keyed.withColumn("band", F.explode(F.array(F.col("band"), F.col("band") - 1))), "b", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    a, b = F.col("size_a"), F.col("size_b")
    overlap = F.ceil((a + b) * (alike / (1 + alike)) - _ROUNDING)
    met = smaller.join(larger, ["word", "band", "piece"]).where(
        ((a < b) | ((a == b) & (F.col("set_id_a") < F.col("set_id_b")))) & (a >= b * alike - _ROUNDING)
        & (F.least(a - F.col("place_a"), b - F.col("place_b")) >= overlap))
    pairs = met.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct()
    words = [sets.select(F.col("set_id").alias(side), F.col("words").alias(f"words_{side}")) for side in "ab"]
    common = F.size(F.array_intersect("words_a", "words_b"))
    union = F.size("words_a") + F.size("words_b") - common
    return pairs.join(words[0], "a").join(words[1], "b").where(common >= union * alike - _ROUNDING).select("a", "b")


def recurring_questions(messages: DataFrame, alike: float = 0.8) -> DataFrame:
    """Clusters of what users write in nearly the same words: ``question, texts, messages, users``.

    Two texts are alike if the distinct words that they share are at least ``alike`` of those in either; word order, case and
    repetition don't matter.  A cluster is all texts linked by alike ones.  ``question`` is its text with the most distinct
    message ids, ``texts`` counts its distinct texts, ``messages`` its ids, and ``users`` its senders.
    """
    written = messages.where((F.col("direction") == "inbound") & F.col("content").isNotNull()).select(
        "uuid", F.col("masked_from_addr").alias("user"), "content", F.sort_array(F.array_distinct(unicode_tokens("content"))).alias("words"))
    written = written.where(F.size("words") > 0).withColumn("set_id", F.md5(F.array_join("words", " ").cast("binary")))
    sets = catalog.checkpoint(written.groupBy("set_id").agg(F.first("words").alias("words")))
    linked = connected_components(alike_pairs(sets, alike), "a", "b").withColumnRenamed("node", "set_id")
    rows = written.drop("words").join(linked, "set_id", "left").withColumn("cluster", F.coalesce("component", "set_id"))

    by_text = rows.groupBy("cluster", "content").agg(F.count_distinct("uuid").alias("n"))
    texts = by_text.groupBy("cluster").agg(F.min(F.struct(-F.col("n"), "content"))["content"].alias("question"), F.count(F.lit(1)).alias("texts"))
    people = rows.groupBy("cluster").agg(F.count_distinct("uuid").alias("messages"), F.count_distinct("user").alias("users"))
    return texts.join(people, "cluster").select("question", "texts", "messages", "users")
