"""Audit how far the sources of each language differ in the terms that they use.

A term is a run of ASCII letters and characters outside ASCII.  Within a language, each source, and the language as a
whole, gives every common term a weight: its share of the source's terms, with one occurrence added so that no share
is zero.  Two sources differ by the sum of ``(p - q)**2 / q`` over all terms.  All weights are whole numbers of
billionths, so every value is exact.

Most terms are absent from most sources.  The sums are therefore the rows of a sparse matrix product, taken row by row
as Gustavson does (ACM TOMS 4(3), 1978): the terms are stored once with the sources that have them, and each source
walks its own terms there and adds to one dense row of sums, a cell for each peer.  No pair of entries leaves a task.
What a term adds where a source lacks it depends only on the other side's count, and is added by distinct count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatledger.llm.shared import per_worker, saved, small

#: Documents of a language that must have a term.
IN_DOCUMENTS = 3
#: Terms listed for each source.
TERMS_LISTED = 200
#: Distinct terms that a task counts, and sums that it adds up, before it sends them on.
HELD_TERMS, HELD_SUMS = 400_000, 16_000_000
#: Bytes of a text that are split at once.
PIECE = 1 << 20

_UPPER = bytes(range(0x41, 0x5B))
_APART = bytes(range(0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80))
_PLAIN = bytes.maketrans(_APART + _UPPER, b" " * len(_APART) + _UPPER.lower())


def terms(text: bytes) -> Iterator[list[bytes]]:
    """All terms of a text in UTF-8, in lists of bounded length."""
    text, start = text.translate(_PLAIN), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _whole(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def weight(count, total, whole: Callable = np.floor_divide):
    """``1 + floor(10**9 * (count + 1) / total)`` in 64 bits, for a total of up to 9 * 10**15; three digits at a time."""
    found, left = 0, count + 1
    for _ in range(3):
        left = left * 1000
        digits = whole(left, total)
        found, left = found * 1000 + digits, left - digits * total
    return found + 1


def difference(p, q, whole: Callable = np.floor_divide):
    """``floor((p - q)**2 / q)``."""
    return whole((p - q) * (p - q), q)


def count_terms(docs: DataFrame, number: dict[tuple[str, str], tuple[int, int]]) -> DataFrame:
    """``lang, source, term, count, docs``: occurrences, and documents with the term; a row may come in several parts."""
    numbers = per_worker(docs.sparkSession, number)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, in_docs = defaultdict(Counter), defaultdict(Counter)

        def rows() -> Iterator[pd.DataFrame]:
            for (lang, source), found in counts.items():
                with_term = in_docs[lang, source]
                yield pd.DataFrame({"lang": lang, "source": source, "term": list(found), "count": list(found.values()), "docs": [with_term[t] for t in found]})
            counts.clear()
            in_docs.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                group, distinct = numbers()[lang, source], set()
                for piece in terms(text):
                    counts[group].update(piece)
                    distinct.update(piece)
                in_docs[group].update(distinct)
                if len(distinct) > HELD_TERMS or sum(map(len, counts.values())) > HELD_TERMS:
                    yield from rows()
        yield from rows()

    return docs.mapInPandas(run, "lang int, source int, term binary, count long, docs long")


def term_index(counted: DataFrame, in_documents: int = IN_DOCUMENTS) -> DataFrame:
    """``lang, term, count, sources, counts``: each common term of a language with the sources that have it."""
    entries = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    found = entries.groupBy("lang", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("in"))
    return found.where(F.col("docs") >= in_documents).select("lang", "term", "count", F.col("in.source").alias("sources"), F.col("in.count").alias("counts"))


def _add_rows(row_of: Callable[[int], np.ndarray], lengths: np.ndarray, source: np.ndarray, p: np.ndarray, lacking: np.ndarray) -> None:
    """Add what the terms that two sources share change in their sums; term ``i`` has the next ``lengths[i]`` entries."""
    starts = np.cumsum(lengths) - lengths
    term = np.repeat(np.arange(len(lengths)), lengths)
    by_source = np.argsort(source, kind="stable")
    owners, first = np.unique(source[by_source], return_index=True)
    for own, entries in zip(owners.tolist(), np.split(by_source, first[1:])):
        n = lengths[term[entries]]
        peers = np.repeat(starts[term[entries]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        mine, theirs, without = np.repeat(p[entries], n), p[peers], lacking[source[peers]]
        change = difference(mine, theirs) - difference(mine, without) - difference(lacking[own], theirs) + difference(lacking[own], without)
        np.add.at(row_of(own), source[peers], change)


def _add_lacking(times: dict[int, Counter], total: np.ndarray, lacking: np.ndarray) -> Iterator[tuple]:
    """What each source's terms change against peers without them, in its own row and in its column."""
    for own, counts in times.items():
        p = weight(np.fromiter(counts, np.int64, len(counts)), total[own])[:, None]
        n = np.fromiter(counts.values(), np.int64, len(counts))
        yield own, None, n @ (difference(p, lacking) - difference(lacking[own], lacking))
        yield None, own, n @ (difference(lacking, p) - difference(lacking, lacking[own]))


def peer_sums(index: DataFrame, totals: dict[int, np.ndarray]) -> DataFrame:
    """``lang, source, peer, value``: parts of the sums over all terms, less what they'd be if no source had any.

    ``totals`` has, for each language, the denominator of every source's weights.
    """
    known = per_worker(index.sparkSession, totals)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        times: dict[int, defaultdict[int, Counter]] = defaultdict(lambda: defaultdict(Counter))

        def rows() -> Iterator[pa.RecordBatch]:
            def part(lang: int, source: int | None, peer: int | None, values: np.ndarray) -> pa.RecordBatch:
                at = np.flatnonzero(values)
                sides = [at if side is None else np.full(len(at), side) for side in (source, peer)]
                return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip((np.full(len(at), lang), *sides, values[at]), (pa.int32(), pa.int32(), pa.int32(), pa.int64()))],
                                                  ["lang", "source", "peer", "value"])

            for (lang, own), values in sums.items():
                yield part(lang, own, None, values)
            for lang, counts in times.items():
                total = known()[lang]
                for source, peer, values in _add_lacking(counts, total, weight(0, total)):
                    yield part(lang, source, peer, values)
            sums.clear()
            times.clear()

        for batch in batches:
            langs = batch.column("lang").to_numpy()
            for lang in np.unique(langs).tolist():
                own = batch.filter(pa.array(langs == lang))
                lengths = own.column("sources").value_lengths().to_numpy().astype(np.int64)
                source, count = (own.column(c).flatten().to_numpy().astype(np.int64) for c in ("sources", "counts"))
                total = known()[lang]
                _add_rows(lambda g: sums.setdefault((lang, g), np.zeros(len(total), np.int64)), lengths, source, weight(count, total[source]), weight(0, total))
                pairs, n = np.unique(np.stack([source, count]), axis=1, return_counts=True)
                for g, c, k in zip(*pairs.tolist(), n.tolist()):
                    times[lang][g][c] += k
            if sum(map(len, sums.values())) > HELD_SUMS:
                yield from rows()
        yield from rows()

    return index.select("lang", "sources", "counts").mapInArrow(run, "lang int, source int, peer int, value long")


def audit_sources(docs: DataFrame) -> DataFrame:
    """Differences between the sources of each language: ``lang, source, part, item, value, rank``.

    Part ``pair`` has a row for every other source of the language (``item``), part ``term`` the terms that the source
    uses more than the language does, the 200 of greatest value.  ``rank`` starts at 1 within each source and part,
    greatest value first, then by ``item``.  Null texts, languages and sources count as empty ones; sources without any
    term take part, and where a language has no common term all differences are 0.  Repeated rows count as often as they
    occur, other columns play no part, and no rows give no rows.

    The list of sources goes to every task.  Its length is about the square root of that of the result.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    groups = sorted((r["lang"], r["source"]) for r in docs.select("lang", "source").distinct().collect())
    langs = {lang: i for i, lang in enumerate(dict.fromkeys(lang for lang, _ in groups))}
    sources: dict[int, list[str]] = {i: [s for other, s in groups if other == lang] for lang, i in langs.items()}
    number = {(lang, s): (i, j) for lang, i in langs.items() for j, s in enumerate(sources[i])}

    index = saved(term_index(count_terms(docs, number)), "term-index")
    kept = {r["lang"]: (r["n"], r["total"]) for r in index.groupBy("lang").agg(F.count("term").alias("n"), F.sum("count").alias("total")).collect()}
    used = index.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("e")).groupBy("lang", "e.sources").agg(F.sum("e.counts").alias("total"))
    totals = {i: np.full(len(own), max(1, kept.get(i, (0, 0))[0]), np.int64) for i, own in sources.items()}
    for row in used.collect():
        totals[row["lang"]][row["sources"]] += row["total"]

    listed = [(i, j, lang, s, kept.get(i, (0, 0))[0], int(totals[i][j]), int(weight(0, totals[i][j])), sum(kept.get(i, (0, 0)))) for (lang, s), (i, j) in number.items()]
    group = small(spark.createDataFrame(listed, "lang_no int, source_no int, lang string, source string, n_terms long, total long, lacking long, lang_total long"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    peer = group.select("lang_no", F.col("source_no").alias("peer_no"), F.col("source").alias("item"), F.col("lacking").alias("peer_lacking"))
    sums = peer_sums(index, totals).groupBy(F.col("lang").alias("lang_no"), F.col("source").alias("source_no"), F.col("peer").alias("peer_no")).agg(F.sum("value").alias("shared"))
    pairs = group.join(peer, "lang_no").where(F.col("source_no") != F.col("peer_no")).join(sums, ["lang_no", "source_no", "peer_no"], "left")
    pairs = pairs.withColumn("value", F.col("n_terms") * difference(F.col("lacking"), F.col("peer_lacking"), _whole) + F.coalesce("shared", F.lit(0)))

    entries = index.select(F.col("lang").alias("lang_no"), F.col("term").cast("string").alias("item"), F.col("count").alias("lang_count"), F.explode(F.arrays_zip("sources", "counts")).alias("e"))
    entries = entries.select("*", F.col("e.sources").alias("source_no"), F.col("e.counts").alias("count")).join(group, ["lang_no", "source_no"])
    p, q = weight(F.col("count"), F.col("total"), _whole), weight(F.col("lang_count"), F.col("lang_total"), _whole)
    more = entries.select("lang", "source", "item", p.alias("p"), q.alias("q")).where("p > q").withColumn("value", difference(F.col("p"), F.col("q"), _whole))
    return ranked(pairs, "pair").unionByName(ranked(more, "term").where(F.col("rank") <= TERMS_LISTED))
