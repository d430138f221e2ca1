"""Every version of a record across exports that overlap, with the time it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def record_versions(records: DataFrame, key: str = "uuid") -> DataFrame:
    """The versions of each record, with ``valid_from`` and ``valid_to`` (null for the current one).

    ``records`` has ``file_id, uploaded_at, row_number`` beside the record's own columns.  Of the records with one key and
    upload time, that of the greatest file counts, and there the last.  A version starts where a record differs in any column from
    the one before it, and holds until the next.  Records without a key are left out.  Each key has one row per upload at most
    before its rows are put in order, however often files repeat it.
    """
    columns = [c for c in records.columns if c not in ("file_id", "uploaded_at", "row_number")]
    newest = F.max(F.struct("file_id", "row_number", F.struct(*columns).alias("record")))
    each = records.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"), "uploaded_at").agg(newest["record"].alias("record"))
    in_order = Window.partitionBy("_key").orderBy("uploaded_at")
    started = each.withColumn("before", F.lag("record").over(in_order)).where(~F.col("record").eqNullSafe(F.col("before")))
    return started.withColumn("valid_to", F.lead("uploaded_at").over(in_order)).select("record.*", F.col("uploaded_at").alias("valid_from"), "valid_to")
