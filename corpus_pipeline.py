"""Turn a corpus into training sequences: drop toxic documents, exact copies and near copies, mix the sources, and pack.

``run(spark, data_dir)`` applies the stages to the ``documents`` table.  Each stage takes
``(spark, docs, data_dir)``; its result is written to the shared work folder and read again, so
a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.llm import exact_dedup, jobs, mixing, packing, simhash, toxicity
from chatledger.llm.shared import saved
from chatledger.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model trained on ``labels`` finds harmless; null texts count as empty."""
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model, docs) < jobs.TOXIC)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for the case of A-Z."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by SimHash fingerprints of three-word shingles, at most three bits apart."""
    return simhash.without_near_copies(docs, shingle=3, reach=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as many times as the source weights call for."""
    return mixing.take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents and their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, jobs.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
