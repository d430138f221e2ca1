"""Skew-proof ``rank()`` within a key, as a distributed prefix sum.

``rank() OVER (PARTITION BY key ORDER BY order)`` puts every row of a key into
one task; a hot key holding a large share of the table then runs in a single
task.  The same numbers come out of a prefix sum that Spark can split:

1. count rows per (key, order) -- a partial aggregate, so exact repeats
   collapse map-side;
2. range-partition those counts on (key, order): a hot key now spans several
   partitions, each holding a contiguous, sorted slice of it;
3. inside each partition, sum the counts of earlier order values of the same
   key (a window over (partition, key), which stays split);
4. carry in, for the first key of each partition, the rows of that key held
   by earlier partitions.  The carry table has one row per partition, a size
   bound independent of the data, so it is broadcast.  Range bounds are
   sampled afresh on every execution, so the partitioned rows are
   checkpointed once before the carry is derived from them;
5. join the ranks back to the rows on (key, order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatledger.sources import catalog


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rank_within_key(df: DataFrame, key: str, order: str, partitions: int | None = None,
                    output: str = "rank") -> DataFrame:
    """Add ``output`` = 1 + number of rows with the same ``key`` and a smaller ``order``.

    Equal ``order`` values share a rank and the next rank skips, as SQL
    ``rank()`` does.  NULL ``order`` values sort first, as in Spark.
    """
    n_parts = _partition_count(df, partitions)
    counts = df.groupBy(key, order).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(n_parts, F.col(key).asc_nulls_first(), F.col(order).asc_nulls_first())
    ranged = ranged.withColumn("_pid", F.spark_partition_id())

    within = Window.partitionBy("_pid", key).orderBy(F.col(order).asc_nulls_first())
    local = ranged.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    # Range bounds come from a sample drawn anew on every execution, so the
    # partition assignment is checkpointed once and shared by every use below.
    local = catalog.checkpoint(local)

    # One row per partition: its first key, and the last key with that key's row count there.
    summary = local.groupBy("_pid").agg(
        F.min(F.struct(F.col(key).alias("k"), F.col(order).alias("o"))).getField("k").alias("_first_key"),
        F.max(F.struct(F.col(key).alias("k"), F.col(order).alias("o"),
                       (F.col("_before") + F.col("_n")).alias("total"))).alias("_last"),
    ).select(
        "_pid", "_first_key",
        F.col("_last.k").alias("_last_key"), F.col("_last.total").alias("_last_total"),
    )
    # Rows of a key held by earlier partitions form a contiguous run whose members
    # all have it as their last key; sum that run and hand it to the next partition.
    by_last = Window.partitionBy("_last_key").orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    by_pid = Window.orderBy("_pid")
    carry = (
        summary.withColumn("_run_total", F.sum("_last_total").over(by_last))
        .withColumn("_prev_last_key", F.lag("_last_key").over(by_pid))
        .withColumn("_prev_run_total", F.lag("_run_total").over(by_pid))
        .select(
            "_pid", "_first_key",
            F.when(F.col("_prev_last_key").eqNullSafe(F.col("_first_key")), F.col("_prev_run_total"))
            .otherwise(F.lit(0)).alias("_carry"),
        )
    )
    ranked = local.join(
        F.broadcast(carry),
        (local["_pid"] == carry["_pid"]) & local[key].eqNullSafe(carry["_first_key"]),
        "left",
    ).select(
        local[key].alias("_k"), local[order].alias("_o"),
        (F.lit(1) + F.col("_before") + F.coalesce(F.col("_carry"), F.lit(0))).cast("long").alias(output),
    )
    joined = df.join(
        ranked, df[key].eqNullSafe(ranked["_k"]) & df[order].eqNullSafe(ranked["_o"]), "inner"
    )
    return joined.select(*[df[c] for c in df.columns], ranked[output])


def next_value_within_key(df: DataFrame, key: str, order: str, value: str, partitions: int | None = None,
                          output: str = "next_value") -> DataFrame:
    """Add ``output`` = the least non-NULL ``value`` among rows of the same ``key`` with a strictly larger ``order``.

    ``order`` is a long (e.g. epoch microseconds).  With ``value`` rising with
    ``order`` this is an as-of lookup of the next event.  Rows are
    range-partitioned on (key, order), so a hot key spans several partitions;
    each partition answers from its own rows with a range window, and the rows
    of its last key take what later partitions hold for that key from a
    summary with one row per partition (broadcast: its size is bounded by the
    number of partitions).
    """
    n_parts = _partition_count(df, partitions)
    ranged = df.repartitionByRange(n_parts, F.col(key).asc_nulls_first(), F.col(order).asc_nulls_first()) \
        .withColumn("_pid", F.spark_partition_id())
    # From the latest row down, so that the window only ever grows.
    later = Window.partitionBy("_pid", key).orderBy(F.col(order).desc()).rangeBetween(Window.unboundedPreceding, -1)
    local = catalog.checkpoint(ranged.withColumn("_local_next", F.min(value).over(later)))

    bounds = local.groupBy("_pid").agg(F.min(key).alias("_first_key"), F.max(key).alias("_last_key"))
    firsts = local.join(bounds, "_pid").where(F.col(key).eqNullSafe(F.col("_first_key"))) \
        .groupBy("_pid", "_first_key").agg(F.min(value).alias("_first_min"))
    ends = bounds.select(F.col("_pid").alias("_p"), F.col("_last_key").alias("_k"))
    carry = ends.join(firsts, F.col("_k").eqNullSafe(F.col("_first_key")) & (F.col("_pid") > F.col("_p"))) \
        .groupBy("_p", "_k").agg(F.min("_first_min").alias("_carry"))
    joined = local.join(F.broadcast(carry), (local["_pid"] == carry["_p"]) & local[key].eqNullSafe(carry["_k"]),
                        "left")
    return joined.select(*[F.col(c) for c in df.columns],
                         F.coalesce(F.col("_local_next"), F.col("_carry")).alias(output))
