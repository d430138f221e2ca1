"""Row updates expressed as DataFrame transformations.

A stored Parquet table has no UPDATE; these return the updated contents,
which the caller writes back (see :func:`chatledger.sources.catalog.rewrite_table`).
They compose lazily, so several updates still run as one pass.
"""

from __future__ import annotations

from typing import Any, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_column_if_missing(df: DataFrame, column: str, sql_type: str) -> DataFrame:
    """``df`` with an all-NULL ``column`` of ``sql_type`` unless the column is already present."""
    if column in df.columns:
        return df
    return df.withColumn(column, F.lit(None).cast(sql_type))


def update_where(df: DataFrame, keys: DataFrame, on: str | Sequence[str], column: str, value: Any) -> DataFrame:
    """Set ``column`` to ``value`` on rows whose ``on`` key occurs in ``keys``; other rows keep theirs.

    ``keys`` holds the key columns under the same names; it is de-duplicated
    and joined once (a left join), so the row count never changes.
    """
    on = [on] if isinstance(on, str) else list(on)
    marks = keys.select(*on).distinct().withColumn("_update_hit", F.lit(True))
    joined = df.join(marks, on, "left")
    updated = F.when(F.col("_update_hit"), F.lit(value)).otherwise(F.col(column))
    return joined.select(*[updated.alias(c) if c == column else F.col(c) for c in df.columns])


def backfill_nulls(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Set ``column`` to ``value`` wherever it is still NULL."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))
