"""Find secrets in texts with an inverted index of trigrams.

A regular expression for a secret can only match a text that holds certain
trigrams: what matches ``(password|secret)[:=].+`` holds all trigrams of
``password`` or all of ``secret``.  So each rule's expression gives a Boolean query on
trigrams (:mod:`chatledger.llm.trigrams`).  The index lists, for each trigram that some query
uses, the documents that hold it; combining these postings leaves few candidates
whose texts the expression itself must search.  A rule without
mandatory trigrams, such as a long run of hex digits, searches every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.llm.shared import ascii_lower, saved, small
from chatledger.llm.trigrams import Query, mandatory_trigrams


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: a Java regular expression, and how long its ``group`` must be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @cached_property
    def query(self) -> Query:
        """The trigrams that a text must hold; the rule searches all texts if there are none."""
        return mandatory_trigrams(self.pattern)


BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
#: Further public formats: private keys, tokens of code hosts and chat services, signed web tokens.
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("host_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``trigram, doc_id``: in which lower-cased texts each of the given trigrams occurs."""
    held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select("doc_id", ascii_lower(F.col("text")).alias("lower")).select(F.explode(held).alias("trigram"), "doc_id")


def candidates(index: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """Documents whose postings satisfy a rule's query: ``doc_id, kinds``, the rules to verify there."""
    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def satisfied(rule: SecretRule) -> Column:
        return reduce(and_, [reduce(or_, [F.size(F.array_except(F.array(*map(F.lit, part)), F.col("held"))) == 0 for part in clause]) for clause in rule.query])

    kinds = F.array_compact(F.array(*[F.when(satisfied(r), F.lit(r.kind)) for r in rules]))
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


_SPANS = "array<struct<start:int,number:int,end:int,kind:string>>"
#: Matches whose spans are listed at once: each span added to a list copies the list.
_PER_BLOCK = 128


def spans(text: Column, rule: SecretRule, number: int) -> Column:
    """Where a rule matches: structs ``start, number, end, kind``, in code points.

    What lies between the matches tells where they begin, as Spark's functions return no positions.
    """
    def all_of(group: int) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)), F.length)

    matches = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("before"), all_of(0).alias("own"), all_of(rule.group).alias("checked"))

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + match["before"]
        end = begin + match["own"]
        span = F.struct(begin.alias("start"), F.lit(number).alias("number"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(match["checked"] >= rule.least, F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(F.coalesce(end, state["at"]).alias("at"), found.alias("found"))  # no match follows the last piece

    def blocks(every: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(_PER_BLOCK))
        return F.transform(firsts, lambda first: F.slice(every, first, _PER_BLOCK))

    def length(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda sum_, match: sum_ + match["before"] + F.coalesce(match["own"], F.lit(0)))

    def listed(parts: Column) -> Column:
        begins = F.aggregate(parts, F.array(F.lit(0)), lambda at, part: F.array_append(at, F.element_at(at, -1) + length(part)))
        in_block = F.zip_with(parts, F.slice(begins, 1, F.size(parts)), lambda part, at: F.aggregate(
            part, F.struct(at.alias("at"), F.array().cast(_SPANS).alias("found")), step)["found"])
        return F.flatten(in_block)

    def once(value: Column, use) -> Column:
        """``use(value)``, where ``value`` is computed once however often it is used."""
        return F.transform(F.array(value), use)[0]

    return once(once(matches, blocks), listed)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Spans of secrets in whole texts, one row per row of ``docs``: ``doc_id, secrets``.

    ``secrets`` holds structs ``start, number, end, kind`` ordered by start, then by the rule's
    ``number``; ``end`` is exclusive.  Matches of one rule don't overlap; those of
    different rules may.  A null text has none.  Rows that share an id are searched one by one.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    indexed = [r for r in rules if r.query]
    if indexed:
        index = saved(trigram_index(rows, sorted({t for r in indexed for clause in r.query for part in clause for t in part})), "trigram-index")
        to_verify = small(saved(candidates(index, indexed).withColumnRenamed("doc_id", "of"), "secret-candidates"))
        rows = rows.join(to_verify, F.col("doc_id").eqNullSafe(F.col("of")), "left")
    else:
        rows = rows.withColumn("kinds", F.array().cast("array<string>"))
    found = []
    for number, rule in enumerate(rules):
        worth_it = F.array_contains("kinds", F.lit(rule.kind)) if rule in indexed else F.rlike("text", F.lit(rule.pattern))
        found.append(F.when(worth_it, spans(F.col("text"), rule, number)).otherwise(F.array().cast(_SPANS)))
    return rows.select("doc_id", F.array_sort(F.concat(*found)).alias("secrets"))
