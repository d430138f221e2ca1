"""Mix sources to target weights by pivotal dependent rounding.

Each source gets a target number of words.  A document of a source that should
come to 1.4 times its words would have to be taken 1.4 times: once for sure, and
once more with probability 0.4.  Independent coin tosses would miss the target
by chance, so the fractions are rounded dependently: two documents meet, and
words move at random from one to the other until one of them has a whole
number of copies.  The other, still fractional, goes on to the next meeting.
Every meeting keeps the expected copies of both documents and the source's
total number of words.

The meetings form a tree: groups of some hundred documents reduce to one
remainder each, and the remainders meet in groups again, so a source of any
size needs a few levels and no task ever holds a whole large source.  The upper
levels are the full ones: every source comes to its last group with some hundred
documents, or all that it has, which can make up for what rounding the last one adds or takes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatledger.llm.shared import WORD, saved

#: Documents that meet in one group of the tree, on average.
GROUP = 200

_OPEN = "struct<size:bigint,doc_id:bigint,share:double,whole:bigint,row:bigint>"
_DECIDED = "array<struct<size:bigint,doc_id:bigint,whole:bigint,more:bigint,row:bigint>>"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Words that the mix should hold of each source: ``source, source_size, n_docs, target``.

    Sources in code point order, null last, take ``weights`` in turn, over and
    over, and share the words of the whole corpus by them.  No source exceeds
    ``most`` times its own words; what it can't take goes to the others by weight.
    That makes each target the smaller of the source's limit and ``level * weight``
    for one common level, found by passing the sources in the order in which
    they reach their limit.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    everything = Window.partitionBy()
    reached = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = reached.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        per_source
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", left / weight_left)
        .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "n_docs", "target")
    )


def _meet(a: Column, b: Column, seed: int) -> Column:
    """Move words between two documents until one has whole copies: ``open`` (the other) and ``done``."""
    a_takes = F.least((1 - a["share"]) * a["size"], b["share"] * b["size"])
    b_takes = F.least((1 - b["share"]) * b["size"], a["share"] * a["size"])
    toss = F.pmod(F.xxhash64(a["doc_id"], b["doc_id"], a["size"], F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    to_a = toss * (a_takes + b_takes) < b_takes

    def outcome(winner: Column, loser: Column, words: Column) -> Column:
        fills = (1 - winner["share"]) * winner["size"] <= loser["share"] * loser["size"]
        done = F.when(fills, _decide(winner, 1)).otherwise(_decide(loser, 0))
        still = F.when(fills, _with_share(loser, loser["share"] - words / loser["size"])).otherwise(
            _with_share(winner, winner["share"] + words / winner["size"]))
        return F.struct(still.alias("open"), done.alias("done"))

    return F.when(to_a, outcome(a, b, a_takes)).otherwise(outcome(b, a, b_takes))


def _with_share(doc: Column, share: Column) -> Column:
    clamped = F.greatest(F.lit(0.0), F.least(F.lit(1.0), share))
    return F.struct(doc["size"].alias("size"), doc["doc_id"].alias("doc_id"), clamped.alias("share"), doc["whole"].alias("whole"),
                    doc["row"].alias("row"))


def _decide(doc: Column, more: int | Column) -> Column:
    more = F.lit(more) if isinstance(more, int) else more
    return F.struct(doc["size"].alias("size"), doc["doc_id"].alias("doc_id"), doc["whole"].alias("whole"), more.cast("long").alias("more"),
                    doc["row"].alias("row"))


def _settle(last: Column, decided: Column) -> Column:
    """Round a source's last open document and let documents of its group make up for the words that this adds or takes."""
    up = F.when(last["share"] >= 0.5, 1).otherwise(0)
    start = F.struct(((up - last["share"]) * last["size"]).alias("excess"), F.array(_decide(last, up)).cast(_DECIDED).alias("docs"))

    def step(state: Column, doc: Column) -> Column:
        change = F.when(doc["more"] == 1, -doc["size"]).otherwise(doc["size"])
        helps = F.abs(state["excess"] + change) < F.abs(state["excess"])
        return F.struct(
            F.when(helps, state["excess"] + change).otherwise(state["excess"]).alias("excess"),
            F.array_append(state["docs"], _decide(doc, F.when(helps, 1 - doc["more"]).otherwise(doc["more"]))).alias("docs"))

    return F.aggregate(F.sort_array(decided, asc=False), start, step)["docs"]


def _reduce_groups(rest: DataFrame, groups: int, level: int, seed: int) -> DataFrame:
    """One tree level: each group of a source's open documents leaves one open document and the decided rest."""
    start = F.struct(F.get("docs", F.lit(0)).alias("open"), F.array().cast(_DECIDED).alias("decided"))

    def step(state: Column, doc: Column) -> Column:
        met = _meet(state["open"], doc, seed + level)
        return F.struct(met["open"].alias("open"), F.array_append(state["decided"], met["done"]).alias("decided"))

    group = F.pmod(F.xxhash64(F.col("open.doc_id"), F.col("open.size"), F.lit(seed + level)), F.lit(groups))
    # Large documents meet first, so that what stays open to the end is small.
    return (
        rest.groupBy("source", "source_size", "n_docs", "target", group.alias("in_group"))
        .agg(F.sort_array(F.collect_list("open"), asc=False).alias("docs"))
        .withColumn("state", F.aggregate(F.slice("docs", 2, F.greatest(F.size("docs") - 1, F.lit(0))), start, step))
        .select("source", "source_size", "n_docs", "target", "state.open", "state.decided")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document, one row per row of ``docs``.

    Returns ``doc_id, source, size`` (words), ``source_size, target`` (words of
    its source, and how many the mix should hold), ``copies`` and ``taken``
    (``copies * size``).  A document is taken ``target / source_size`` times,
    rounded down or up.  When a source's last open document is rounded, documents of
    its group change over to make up for it, so a source misses its target by
    about half a small document.

    A null text has no words.  Documents without words have no share to round
    and are taken once.  Rows with the same id are rounded one by one.  Other columns
    of ``docs`` don't matter.  The same rows give the same mix in every run.
    """
    numbered = docs.select("doc_id", "source", "text", F.monotonically_increasing_id().alias("row"))
    return _mix_rows(numbered, weights, most, seed).drop("row")


def _mix_rows(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3, seed: int = 17) -> DataFrame:
    """:func:`mix_sources` for rows with a number of their own in the column ``row``, which the result has too."""
    sizes = saved(docs.select(
        "row", F.col("doc_id").cast("long").alias("doc_id"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    targets = saved(source_targets(sizes, weights, most), "mix-targets")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    planned = (
        sizes.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("of")
        .withColumn("rate", rate)
        .withColumn("open", F.struct("size", "doc_id", (F.col("rate") - F.floor("rate")).alias("share"), F.floor("rate").alias("whole"), "row").cast(_OPEN))
    )
    kept = ["source", "source_size", "target"]
    decided = [planned.where("open.share = 0").select(*kept, _decide(F.col("open"), 0).alias("doc"))]
    rest = planned.where("open.share > 0").select(*kept, "n_docs", "open")
    largest = targets.agg(F.max("n_docs")).first()[0] or 1
    levels = 1
    while GROUP**levels < largest:
        levels += 1
    for level in range(1, levels + 1):
        groups = GROUP ** (levels - level)
        # A source that has no more documents than there are groups waits for a later level.
        waits = F.col("n_docs") <= groups if level < levels else F.lit(False)
        reduced = _reduce_groups(rest.where(~waits), groups, level, seed)
        if level == levels:
            reduced = reduced.withColumn("decided", _settle(F.col("open"), F.col("decided")))
        reduced = saved(reduced, "mix-level")
        decided.append(reduced.select(*kept, F.explode("decided").alias("doc")))
        rest = reduced.drop("decided").unionByName(rest.where(waits))
    rows = reduce(DataFrame.unionByName, decided).withColumn("copies", F.col("doc.whole") + F.col("doc.more"))
    return rows.select("doc.doc_id", "source", "doc.size", "source_size", "target", "copies",
                       (F.col("copies") * F.col("doc.size")).alias("taken"), "doc.row")


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as many times as :func:`mix_sources` takes it.

    Rows that share an id, or have none, are taken one by one.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), own), "mix-rows")
    copies = _mix_rows(rows.select("row", "document.doc_id", "document.source", "document.text"), **options).select("row", "copies")
    times = F.expr("explode(array_repeat(0, cast(copies AS int)))").alias("copy_of")
    return rows.join(copies, "row").select("document", times).select("document.*")
