"""Exact search for the largest inner products, with a table of distances to pivots.

Vectors are rounded down to whole multiples of a small step, so that scores are whole numbers and exact.  One more
component gives all vectors of a block the same length, and leaves inner products as they are: then the largest
product belongs to the nearest vector (Bachrach et al., RecSys 2014), and distances obey the triangle inequality.  Each
block keeps the distances of its vectors to many pivots (Mico, Oncina and Vidal, LAESA, 1994).  A vector can be no nearer
to a query than their distances to any pivot differ; of all pivots, the greatest such difference counts.  Vectors are
compared in the order of these bounds until no bound allows a score as good as the ones found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatledger.llm.shared import saved

#: Vectors, queries and pivots of a block.
PER_BLOCK, QUERIES, PIVOTS = 16_384, 256, 32
#: Queries whose bounds are computed at once, so that these stay in the processor's cache.
AT_ONCE = 16
#: Squared lengths below this are exact.
EXACT = 2.0**52


def choose_pivots(vectors: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Rows far from each other: each next one is the farthest from all before it."""
    apart, chosen = np.full(len(vectors), np.inf), []
    at = 0
    for _ in range(min(n, len(vectors))):
        chosen.append(at)
        apart = np.minimum(apart, np.square(vectors - vectors[at]).sum(axis=1))
        at = int(apart.argmax())
    return np.array(chosen, int)


def levelled(vectors: np.ndarray, top: float) -> np.ndarray:
    """The vectors with one more component, which makes the length of each the square root of ``top``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(0, top - np.square(vectors).sum(axis=1)))])


def distances(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    squares = np.square(some).sum(axis=1)[:, None] + np.square(others).sum(axis=1) - 2 * some @ others.T
    return np.sqrt(np.maximum(0, squares)).astype(np.float32)


def highest_scores(to_pivots: np.ndarray, table: np.ndarray, lengths: np.ndarray, top: float) -> np.ndarray:
    """Upper bounds of the scores of each query (row) and vector (column), from their distances to the pivots.

    ``lengths`` are the squared lengths of the queries.  The bounds allow for the rounding of the distances.
    """
    found = np.empty((len(to_pivots), table.shape[1]), np.float32)
    for start in range(0, len(found), AT_ONCE):
        part = found[start : start + AT_ONCE]
        part[:] = 0
        step = np.empty_like(part)
        for own, others in zip(to_pivots[start : start + AT_ONCE].T, table):
            np.subtract(own[:, None], others, out=step)
            np.maximum(part, np.abs(step, out=step), out=part)
    both = (lengths + top)[:, None].astype(np.float32)
    return (both * np.float32(1 + 1e-5) - np.square(found, out=found)) / 2


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers with ``query``, cut to 64 bits."""
    most = np.sqrt(np.square(vectors).sum(axis=1).max(initial=0) * np.square(query).sum()) if vectors.dtype == np.float64 else 0
    if most < 2**52:
        return (vectors @ query.astype(vectors.dtype)).astype(np.int64)
    exact = np.frompyfunc(int, 1, 1)
    return np.clip((exact(vectors) * exact(query)).sum(axis=1), -(2**63), 2**63 - 1).astype(np.int64)


def index_vectors(vectors: DataFrame, block_size: int = PER_BLOCK, pivots: int = PIVOTS) -> DataFrame:
    """Blocks of ``vec_id, vector`` with pivots and all distances to them; without pivots, just blocks.

    Very long vectors, whose lengths are not exact, have blocks of their own and no pivots.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def block(size: int, long: bool, ids: list[int], own: list[np.ndarray]) -> pd.DataFrame:
            order = np.argsort(ids)
            ids, own = np.array(ids, "<i8")[order], np.array(own, "<f8").reshape(len(ids), size)[order]
            top = float(np.square(own).sum(axis=1).max())
            level = levelled(own, top) if pivots and not long else np.empty((0, size + 1))
            chosen = level[choose_pivots(level, pivots)]
            return pd.DataFrame([(size, top, *(a.tobytes() for a in (ids, own, chosen, distances(chosen, level))))],
                                columns=["size", "top", "ids", "vectors", "pivots", "distances"])

        waiting: dict[tuple[int, bool], tuple[list, list]] = {}
        for batch in batches:
            for vec_id, vector in zip(batch["vec_id"], batch["vector"]):
                vector = np.floor(vector)
                kind = len(vector), bool(np.square(vector).sum() >= EXACT)
                ids, own = waiting.setdefault(kind, ([], []))
                ids.append(vec_id)
                own.append(vector)
                if len(ids) == block_size:
                    yield block(*kind, *waiting.pop(kind))
        for kind, kept in waiting.items():
            yield block(*kind, *kept)

    return vectors.mapInPandas(run, "size int, top double, ids binary, vectors binary, pivots binary, distances binary")


def best_of_block(query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, bound: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors but the query's own, given what each can score at most."""
    bound = np.where(ids == query_id, -np.inf, bound)
    at = np.argsort(-bound) if len(ids) <= 8 * k else np.argpartition(-bound, 8 * k)[: 8 * k]
    scores = products(vectors[at], query)
    if len(ids) > len(at):
        # Go on in the order of the bounds, up to where none allows a better score.
        at = np.flatnonzero(bound >= np.partition(scores, -k)[-k])
        scores = products(vectors, query)[at] if 4 * len(at) > len(ids) else products(vectors[at], query)
    others = ids[at] != query_id
    at, scores = at[others], scores[others]
    if len(at) > k:
        good = scores >= np.partition(scores, -k)[-k]
        at, scores = at[good], scores[good]
    best = np.lexsort([ids[at], -scores])[:k]
    return ids[at[best]], scores[best]


def _search(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.rename(columns={"size": "n"}).itertuples():
                ids, query_ids = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.query_ids, "<i8")
                vectors, queries = (np.frombuffer(v, "<f8").reshape(len(i), row.n) for v, i in ((row.vectors, ids), (row.queries, query_ids)))
                pivots = np.frombuffer(row.pivots, "<f8").reshape(-1, row.n + 1)
                lengths = np.square(queries).sum(axis=1)
                if len(pivots) and lengths.max() < EXACT:
                    table = np.frombuffer(row.distances, "<f4").reshape(len(pivots), len(ids))
                    bounds = highest_scores(distances(levelled(queries, 0), pivots), table, lengths, row.top)
                else:
                    bounds = np.full((len(queries), len(ids)), np.inf, np.float32)
                if row.top * lengths.max() < 2**46:  # then 32-bit numbers hold all scores and sums exactly
                    vectors = vectors.astype(np.float32)
                found = [best_of_block(q, query, ids, vectors, bound, k) for q, query, bound in zip(query_ids, queries, bounds)]
                yield pd.DataFrame({"query_id": np.repeat(query_ids, [len(i) for i, _ in found]), "vec_id": np.concatenate([i for i, _ in found]),
                                    "score": np.concatenate([s for _, s in found])})

    return run


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, steps: int = 64) -> DataFrame:
    """The ``k`` largest inner products of each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``, each of whose components ``x`` becomes ``floor(steps * x)``.  Rows where
    ``is_query`` holds are the queries, and all rows but those with the query's own id are candidates.  ``rank`` starts at
    1, ties go to the smaller id.  Zero vectors take part; vectors that are null or hold null or infinite components (also
    once multiplied) don't, nor do rows without an id.  Vectors of different sizes are not compared.  Of rows that share an
    id, the smallest vector counts.  Scores beyond 64 bits become the nearest 64-bit number.

    Each block of queries meets each block of vectors once, so the work grows with queries times vectors.
    """
    level = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * F.lit(float(steps)))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), level.alias("vector"), is_query.alias("asks"))
    rows = saved(rows.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).groupBy("vec_id")
                 .agg(F.min("vector").alias("vector"), F.bool_or("asks").alias("asks")), "whole-vectors")
    blocks = saved(index_vectors(rows).withColumn("block", F.xxhash64("ids")), "pivot-tables")
    queries = index_vectors(rows.where("asks"), QUERIES, pivots=0).select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    meets = blocks.groupBy("size").agg(F.collect_list("block").alias("blocks"))
    asked = saved(queries.join(meets, "size").select("size", F.explode("blocks").alias("block"), "query_ids", "queries"), "query-blocks")
    found = asked.join(blocks, ["size", "block"]).mapInPandas(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
