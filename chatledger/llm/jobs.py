"""Named jobs over a data folder: each applies one operator to its whole table and returns one row per input row or piece."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.llm import divergence, exact_dedup, exact_search, katz, main_text, mixing, nearest, packing, secret_scan, simhash, toxicity, url_filter
from chatledger.sources.tables import read_table

URL_RULES = [
    url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "example.org", "/es/"), url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"), url_filter.Rule("block", "com", "/de/"),
]
#: From this score on a document counts as toxic.
TOXIC = 0.3


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``."""
    return main_text.extract_pages(read_table(spark, data_dir, "pages"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the url rules allow each page: ``page_id, host, path, rule, verdict``."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the component that it belongs to."""
    return simhash.near_copies(read_table(spark, data_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of each document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that never sees the labels of the held-out quarter."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = toxicity.fit(docs.where(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model, docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each base kind, a digest of the base spans, and all spans as text."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    base = [r.kind for r in secret_scan.BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    digest = F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))).cast("binary"), 256)
    return found.select("doc_id", *map(count, base), digest.alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model of nine tenths of them."""
    return katz.score_texts(read_table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row stays of each group of equal texts."""
    return exact_dedup.exact_copies(read_table(spark, data_dir, "documents"))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products, in whole numbers, of every vector whose id is divisible by 20."""
    return exact_search.top_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that each uses more than its language."""
    return divergence.audit_sources(read_table(spark, data_dir, "documents"))
