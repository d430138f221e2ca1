"""Helpers that several operators of this package use."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.sources.catalog import shared_work_dir

T = TypeVar("T")

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder below the shared work folder, and read it from there.

    This cuts the lineage: a lost executor costs a reread of files that every
    machine reaches, and several readers don't compute the rows again.
    """
    path = f"{shared_work_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Have ``df``, a stored table of a few short columns, broadcast in joins if it has at most ``most`` rows; else Spark shuffles both sides."""
    return F.broadcast(df) if df.count() <= most else df


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def per_worker(spark: SparkSession, value: T) -> Callable[[], T]:
    """Send ``value`` to the Python workers; the function returned gives each worker one copy that lives on between tasks."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def get() -> T:
        if not hasattr(sent, "unpacked"):
            sent.unpacked = cloudpickle.loads(sent.value)
        return sent.unpacked

    return get
