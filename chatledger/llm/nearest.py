"""Nearest neighbours by inner product, found through one-bit codes of rotated vectors.

A random rotation spreads a vector evenly over its coordinates; then their signs
alone, one bit each, tell its direction well (Gao and Long, "RaBitQ",
SIGMOD 2024).  From the bits, the vector's length and one correction
factor follows an estimate of its inner product with any query, and a bound on
the error.  Only vectors that may still be among the best by that bound are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatledger.llm.shared import saved

#: Vectors and queries that are compared at once.
PER_BLOCK, QUERIES = 16_384, 256
#: Standard deviations that an estimate may be off; of random vectors, fewer than 1 in 1000 are further off.
CONFIDENCE = 3.5

_BLOCK = "block long, size int, ids binary, vectors binary, codes binary, lengths binary, factors binary"


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, zero or empty, all components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(size: int) -> np.ndarray:
    """The random rotation of vectors with ``size`` components; always the same one."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def lengths_of(vectors: np.ndarray) -> np.ndarray:
    """Lengths of vectors, whose squares may be beyond what a number can hold."""
    most = np.abs(vectors).max(axis=1)
    return np.minimum(most * np.linalg.norm(vectors / most[:, None], axis=1), np.finfo(float).max)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths, and correction factors (inner products of unit vectors with their codes)."""
    size = vectors.shape[1]
    lengths = lengths_of(vectors)
    rotated = (vectors / lengths[:, None]) @ rotation(size)
    return np.packbits(rotated > 0, axis=1), lengths, np.abs(rotated).sum(axis=1) / np.sqrt(size)


def bounds(codes: np.ndarray, lengths: np.ndarray, factors: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest likely inner products of each query (row) with each coded vector (column).

    They are shares of the largest product that the lengths allow, so vectors of any size have bounds.
    """
    size = queries.shape[1]
    lengths, queries = lengths / lengths.max(), queries / lengths_of(queries)[:, None]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    estimate = (queries @ rotation(size)).astype(np.float32) @ signs.T / np.float32(np.sqrt(size)) * (lengths / factors).astype(np.float32)
    off = CONFIDENCE * lengths * np.sqrt(np.maximum(0, 1 / factors**2 - 1) / max(1, size - 1)) + 1e-5 * lengths
    off = off.astype(np.float32)
    return estimate - off, estimate + off


def index_vectors(vectors: DataFrame, block_size: int = PER_BLOCK) -> DataFrame:
    """Blocks of ids, vectors and their codes, from usable ``vec_id, vector``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def block(ids: list[int], own: list[np.ndarray]) -> pd.DataFrame:
            order = np.argsort(ids, kind="stable")
            ids, own = np.array(ids, "<i8")[order], np.stack(own)[order].astype("<f8")
            codes, lengths, factors = encode(own)
            arrays = [a.tobytes() for a in (ids, own, codes, lengths, factors)]
            return pd.DataFrame([(xxhash.xxh64_intdigest(arrays[0]) >> 1, own.shape[1], *arrays)], columns=["block", "size", "ids", "vectors", "codes", "lengths", "factors"])

        waiting: dict[int, tuple[list, list]] = {}
        for batch in batches:
            for vec_id, vector in zip(batch["vec_id"], batch["vector"]):
                ids, own = waiting.setdefault(len(vector), ([], []))
                ids.append(vec_id)
                own.append(vector)
                if len(ids) == block_size:
                    yield block(*waiting.pop(len(vector)))
        for ids, own in waiting.values():
            yield block(ids, own)

    return vectors.mapInPandas(run, _BLOCK)


def _search(ids: np.ndarray, vectors: np.ndarray, coded: tuple, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    least, greatest = bounds(*coded, queries)
    own = query_ids[:, None] == ids
    least[own] = greatest[own] = -np.inf
    enough = np.partition(least, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.finfo(np.float32).max)
    for query_id, query, possible in zip(query_ids, queries, greatest >= np.maximum(enough, -np.finfo(np.float32).max)[:, None]):
        at = np.flatnonzero(possible)
        scores = (vectors[at] * query).sum(axis=1)
        best = np.argsort(-scores, kind="stable")[:k]  # ids ascend, so ties go to the smaller one
        yield pd.DataFrame({"query_id": query_id, "vec_id": ids[at[best]], "score": scores[best]})


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; rows where ``is_query`` holds are the queries, and all
    rows but those with the query's own id are candidates.  ``rank`` starts at 1, ties go to the smaller id, and
    ``score`` is exact.  Vectors that are null, zero, or hold null or infinite components take no part, nor do rows
    without an id; vectors of different sizes are not compared.  Of rows that share an
    id, the smallest vector counts.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = saved(rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).groupBy("vec_id")
                 .agg(F.min("vector").alias("vector"), F.bool_or("asks").alias("asks")), "vectors")
    blocks = saved(index_vectors(rows.select("vec_id", "vector")), "vector-index")
    queries = index_vectors(rows.where("asks").select("vec_id", "vector"), QUERIES).select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                n, ids = row.size_, np.frombuffer(row.ids, "<i8")
                coded = (np.frombuffer(row.codes, np.uint8).reshape(len(ids), -1), np.frombuffer(row.lengths, "<f8"), np.frombuffer(row.factors, "<f8"))
                found = _search(ids, np.frombuffer(row.vectors, "<f8").reshape(-1, n), coded,
                                np.frombuffer(row.query_ids, "<i8"), np.frombuffer(row.queries, "<f8").reshape(-1, n), k)
                yield pd.concat(found)

    # Each block of the stated queries meets each block of the index once.
    blocks_of = blocks.groupBy("size").agg(F.collect_list("block").alias("meets"))
    asked = saved(queries.join(blocks_of, "size").select("size", F.explode("meets").alias("block"), "query_ids", "queries"), "query-blocks")
    found = asked.join(blocks, ["size", "block"]).withColumnRenamed("size", "size_").mapInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
