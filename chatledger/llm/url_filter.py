"""Judge urls by host and path rules that a cascade of Bloom filters holds.

A Bloom filter never misses a listed key but also accepts some others.  Since
every key that will ever be asked for is known -- the corpus has a finite set of urls --
the wrongly accepted ones can be listed in turn: the second filter
holds those, the third holds the listed keys that the second accepts by
mistake, and so on until no mistakes are left.  A key is listed exactly when
the first filter that rejects it has an even number.  The filters take a few
bits per listed key and travel inside the query plan, so judging a url needs
no join, however long the lists are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.llm.shared import ascii_lower, saved


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, below a path prefix such as ``/fr/``."""

    verdict: str
    host: str
    path: str

    @property
    def key(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class BloomFilter:
    """Bits in words of 64, as a constant of the query plan."""

    words: str
    n_bits: int
    n_hashes: int
    seed: int

    def accepts(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")
        places = _places(key, self.n_bits, self.n_hashes, self.seed)
        return reduce(and_, (F.getbit(F.get(words, (at / 64).cast("int")), (at % 64).cast("int")) == 1 for at in places))


def _places(key: Column, n_bits: int, n_hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed), F.lit(i)), F.lit(n_bits)) for i in range(n_hashes)]


def _bloom_filter(keys: DataFrame, n_keys: int, false_share: float, seed: int) -> BloomFilter:
    """The filter that holds column ``key`` and accepts about ``false_share`` of other keys."""
    n_hashes = max(1, round(-math.log2(false_share)))
    n_bits = 64 * math.ceil(max(1, n_keys) * n_hashes / math.log(2) / 64)
    at = keys.select(F.explode(F.array(*_places(F.col("key"), n_bits, n_hashes, seed))).alias("at"))
    words = at.groupBy((F.col("at") / 64).cast("int").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 AS int))")).alias("bits"))
    held = {r["word"]: r["bits"] for r in words.collect()}
    return BloomFilter(",".join(str(held.get(i, 0)) for i in range(n_bits // 64)), n_bits, n_hashes, seed)


def build_cascade(universe: DataFrame, seed: int = 0) -> list[BloomFilter]:
    """Filters that tell the listed keys of ``universe`` (``key, listed``, each key once) from all others.

    The first filter's size follows the number of listed keys; later ones
    shrink by half or more.  They are what reaches the Spark driver: about
    ``1.5 * log2(keys / listed)`` bits per listed key.
    """
    n = universe.agg(F.count_if("listed").alias("inside"), F.count_if(~F.col("listed")).alias("outside")).first()
    if not n["inside"]:
        return []
    inside, outside = universe.where("listed"), universe.where(~F.col("listed"))
    false_share = min(0.5, n["inside"] / (math.sqrt(2) * max(1, n["outside"])))
    filters, n_inside = [], n["inside"]
    while n_inside:
        filters.append(_bloom_filter(inside, n_inside, false_share if not filters else 0.5, seed + len(filters)))
        # What should be outside but is accepted is what the next filter has to hold.
        inside, outside = saved(outside.where(filters[-1].accepts(F.col("key"))), "cascade"), inside
        n_inside = inside.count()
    return filters


def in_cascade(filters: list[BloomFilter], key: Column) -> Column:
    """Whether ``key``, one of the universe, is listed: the number of filters that accept it in a row is odd."""
    answer = F.lit(len(filters) % 2 == 1)
    for i in reversed(range(len(filters))):
        answer = F.when(filters[i].accepts(key), answer).otherwise(F.lit(i % 2 == 1))
    return answer


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty where it is null or has no ``://``."""
    known = F.coalesce(url.contains("://"), F.lit(False))
    rest = F.substr(url, F.instr(url, "://") + 3)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.when(known, ascii_lower(host)).otherwise(""), F.when(known, path).otherwise("")


def rule_keys(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Every key that a rule fitting this url could have, longest first.

    Rules differ in the number of host labels and the length of the path; a
    url has one possible key for each such shape that occurs in the rules.
    """
    shapes = sorted({(len(r.key), r.host.count(".") + 1, len(r.path)) for r in rules}, reverse=True)
    shapes = list(dict.fromkeys((labels, length) for _, labels, length in shapes))
    labels_here = F.size(F.split(host, r"\."))
    keys = [F.when((host != "") & (labels_here >= labels) & (F.length(path) >= length),
                   F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length))) for labels, length in shapes]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*keys))), lambda a, b: F.length(b) - F.length(a))


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """The verdict on each row's ``url``: ``page_id, host, path, rule, verdict``.

    The longest fitting rule decides; ``rule`` is its host and path, and null where
    none fits, in which case ``default`` is the verdict.  Rules must differ in
    host or path.  A null url, or one without ``://``, has an empty host and path and fits no rule.
    Repeated rows are judged alike; other columns of ``pages`` don't matter.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not rules:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    asked = parts.select(F.explode(rule_keys(F.col("host"), F.col("path"), rules)).alias("key")).distinct()
    listed = pages.sparkSession.createDataFrame([(r.key, r.verdict) for r in rules], "key string, verdict string")
    universe = saved(
        asked.select("key", F.lit(None).cast("string").alias("verdict")).unionByName(listed)
        .groupBy("key").agg(F.max("verdict").alias("verdict")), "url-keys")
    cascades = {v: build_cascade(universe.select("key", F.coalesce(F.col("verdict") == v, F.lit(False)).alias("listed")), 100 * i)
                for i, v in enumerate(sorted({r.verdict for r in rules}))}

    def verdict_of(key: Column) -> Column:
        found = F.lit(None).cast("string")
        for verdict, filters in cascades.items():
            found = F.when(in_cascade(filters, key), F.lit(verdict)).otherwise(found)
        return found

    hits = F.filter(F.transform(rule_keys(F.col("host"), F.col("path"), rules), lambda k: F.struct(k.alias("rule"), verdict_of(k).alias("verdict"))),
                    lambda hit: hit["verdict"].isNotNull())
    best = F.get(hits, F.lit(0))
    return parts.withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
