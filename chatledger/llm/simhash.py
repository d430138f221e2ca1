"""Link near copies whose SimHash fingerprints differ in a few bits.

Fingerprints are compared through vantage-point trees.  A tree node takes one
fingerprint as vantage point and splits the others at a radius around it.  By the
triangle inequality two fingerprints within ``reach`` bits of each other can only
be separated if the outer one lies within ``reach`` of the border.  Those
outer ones go to both sides, and each side is then searched by itself.  The upper
part of a tree deals the fingerprints to shards; each shard continues it in memory.

Distances between unrelated fingerprints hardly vary, so a border a few bits wide
holds a good part of them, at every level anew.  Four trees avoid that: each
measures distances on one quarter of the bits, where two fingerprints that differ in
``reach`` bits are, in one quarter at least, within ``reach // 4``.  For up to three bits
the border is empty and every tree holds each fingerprint once.  Where a
quarter tells too few fingerprints apart, its tree goes on with distances on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatledger.llm.shared import saved
from chatledger.operators.components import connected_components

#: Fingerprints in a shard, about; and in a leaf, where all are compared.
PER_SHARD, PER_LEAF = 50_000, 400
#: Fingerprints that the upper trees are fitted to.
SAMPLE = 100_000

#: The bits that each tree measures distances on.
QUARTERS = [np.uint64(0xFFFF << at) for at in (0, 16, 32, 48)]
ALL_BITS = np.uint64(0xFFFF_FFFF_FFFF_FFFF)

_BYTES = (np.arange(8) * 256).astype(np.int64)
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def simhash(text: bytes | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of a whole text; 0 if it has no words."""
    words = (text or b"").lower().split()  # of bytes: just A-Z, and just ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[: len(last)].tolist(), last.tolist())], "<u8")
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTES).ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits((2 * seen > len(hashes)).ravel(), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf(T.LongType())
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return prints(text.cast("string").cast("binary"))


def _distance(prints: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.bitwise_count(prints ^ to)


class Border(NamedTuple):
    """Where a node splits: at ``radius`` around ``vantage``; up to ``width`` further out, fingerprints go to both sides."""

    bits: np.uint64
    vantage: np.uint64
    radius: int
    width: int

    def sides(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance = _distance(prints & self.bits, self.vantage & self.bits)
        return distance <= self.radius + self.width, distance > self.radius


def _split(prints: np.ndarray, quarter: np.uint64, reach: int) -> Border | None:
    """A border on the tree's quarter of the bits, or else on all bits; None if the set hardly shrinks by either."""
    vantage = prints[len(prints) // 2]
    for bits, width in ((quarter, reach // len(QUARTERS)), (ALL_BITS, reach)):
        border = Border(bits, vantage, int(np.median(_distance(prints & bits, vantage & bits))), width)
        if max(side.mean() for side in border.sides(prints)) < 0.95:
            return border
    return None


def plant(sample: np.ndarray, expected: float, reach: int) -> list[tuple[Border, int, int] | np.uint64]:
    """The upper trees as one list of nodes, the four roots first.

    A node holds its border and the places of its inner and outer side, a shard just its tree's quarter.
    """
    nodes: list[tuple[Border, int, int] | np.uint64] = list(QUARTERS)
    todo = [(at, sample, expected) for at in range(len(QUARTERS))]
    while todo:
        at, own, size = todo.pop()
        quarter = nodes[at]
        if size > PER_SHARD and len(own) >= 20 and (border := _split(own, quarter, reach)):
            nodes[at] = (border, len(nodes), len(nodes) + 1)
            todo += [(len(nodes) + i, own[side], size * side.mean()) for i, side in enumerate(border.sides(own))]
            nodes += [quarter, quarter]
    return nodes


def deal(trees: list[tuple[Border, int, int] | np.uint64], prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The shards of all four trees that fingerprints belong to, with their members."""
    todo = [(at, prints) for at in range(len(QUARTERS))]
    while todo:
        at, own = todo.pop()
        if not isinstance(trees[at], tuple):
            yield at, own
        elif len(own):
            border, *places = trees[at]
            todo += [(place, own[side]) for place, side in zip(places, border.sides(own))]


def _lowest_linked(prints: np.ndarray, reach: int) -> np.ndarray:
    """For each fingerprint, the lowest index in its component, all being compared in blocks."""
    lowest, step = np.arange(len(prints)), max(1, 2_000_000 // len(prints))
    while True:
        new = np.concatenate([np.where(_distance(prints[i : i + step, None], prints) <= reach, lowest, len(prints)).min(axis=1)
                              for i in range(0, len(prints), step)])
        new = new[new]
        if (new == lowest).all():
            return lowest
        lowest = new


def links(prints: np.ndarray, quarter: np.uint64, reach: int) -> np.ndarray:
    """Pairs that connect what a shard holds within ``reach`` bits: a star for each component of a leaf, not all pairs."""
    todo, found = [prints], [np.empty((0, 2), np.uint64)]
    while todo:
        own = todo.pop()
        border = _split(own, quarter, reach) if len(own) > PER_LEAF else None
        if border:
            todo += [own[side] for side in border.sides(own)]
        elif len(own) > 1:
            close = _distance(own[:, None], own) <= reach if len(own) <= PER_LEAF else None
            some = own if close is None else own[close.sum(axis=1) > 1]
            if len(some):
                to = some[_lowest_linked(some, reach)]
                found.append(np.stack([some, to], axis=1)[some != to])
    return np.unique(np.concatenate(found), axis=0)


def linked_fingerprints(prints: DataFrame, reach: int) -> DataFrame:
    """Edges ``src, dst`` that connect all distinct values of ``print`` within ``reach`` bits of each other."""
    count = prints.count()
    # A share of all hashes, so that about SAMPLE rows come in all, from however many tasks.
    draw = F.pmod(F.xxhash64("print"), F.lit(1 << 40))
    drawn = prints.select("print", draw.alias("draw")).where(F.col("draw") < int(min(1, SAMPLE / max(1, count)) * (1 << 40))).toPandas().sort_values(["draw", "print"])
    trees = plant(drawn["print"].to_numpy(np.int64).view(np.uint64), count, reach)

    def to_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, own in deal(trees, batch["print"].to_numpy(np.int64).view(np.uint64)):
                yield pd.DataFrame({"shard": shard, "print": own.view(np.int64)})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        own = np.sort(shard["print"].to_numpy(np.int64).view(np.uint64))
        return pd.DataFrame(links(own, trees[shard["shard"].iloc[0]], reach).view(np.int64), columns=["src", "dst"])

    return prints.select("print").mapInPandas(to_shards, "shard int, print long").groupBy("shard").applyInPandas(search, "src long, dst long")


def near_copies(docs: DataFrame, shingle: int = 3, reach: int = 3, carry_rows: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint, component_id, kept``.

    ``fingerprint`` is in 16 hex digits.  Documents are linked if their fingerprints differ in at
    most ``reach`` bits, and ``component_id`` is the smallest id that can be reached over links.
    Texts without words, null ones too, share the fingerprint zero.  ``kept`` marks one row of each
    component, one with the smallest id (null ids count as the largest).
    With ``carry_rows`` the original row follows as the struct ``document``.
    """
    own = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")] if carry_rows else []
    rows = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprint(F.col("text"), shingle).alias("print"), *own)
                 .withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    by_id = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    prints = saved(rows.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.min_by("row", by_id).alias("first_row")), "distinct-fingerprints")
    linked = connected_components(linked_fingerprints(prints, reach))
    grouped = prints.join(linked, F.col("print") == F.col("node"), "left").withColumn("component", F.coalesce("component", "print"))
    first = F.coalesce("first_id", F.lit((1 << 63) - 1))
    heads = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"), F.min_by("first_row", first).alias("head"))
    component = saved(grouped.select("print", "component").join(heads, "component").drop("component"), "components")
    return rows.join(component, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id", (F.col("row") == F.col("head")).alias("kept"),
        *(["document"] if carry_rows else []))


def without_near_copies(docs: DataFrame, shingle: int = 3, reach: int = 3) -> DataFrame:
    """One row of ``docs`` from each component of :func:`near_copies`, with its columns."""
    return near_copies(docs, shingle, reach, carry_rows=True).where("kept").select("document.*")
