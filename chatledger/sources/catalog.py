"""Catalog namespaces and table writes: full refresh, create-once, rewrite.

Parquet tables cannot be updated in place.  Updates are therefore expressed as new
table contents computed from the old ones, written to a new folder that the
table then points to (:func:`rewrite_table`), or -- for a partitioned table
-- as new folders for only the partitions that change.
"""

from __future__ import annotations

import uuid as _uuid
from typing import Callable
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Added to a table's name for its next contents, while they take its place.
_NEXT = "_next"
#: How Spark names the partition of rows without a value.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the session's checkpoint folder, computing ``df`` once.

    Writing a checkpoint re-runs the plan unless it is persisted, so the rows
    are cached for the duration of the write and released afterwards.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def shared_work_dir(spark: SparkSession) -> str:
    """The folder all executors share for checkpoints and run-scoped tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder).  Jobs never fall back to a machine-local temporary folder.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    raise RuntimeError(
        "no shared work folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach"
    )


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create the catalog database ``name`` only when it is missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")
    return name


def fresh_namespace(spark: SparkSession, prefix: str = "chatledger") -> str:
    """A new, empty database under the shared work folder, for one run's tables."""
    name = f"{prefix}_{_uuid.uuid4().hex[:12]}"
    return ensure_namespace(spark, name, f"{shared_work_dir(spark)}/{name}.db")


def qualified(namespace: str | None, table: str) -> str:
    return f"{namespace}.{table}" if namespace else table


def table_exists(spark: SparkSession, table: str) -> bool:
    """Whether ``table`` exists, once a switch to new contents that was stopped partway is completed."""
    if spark.catalog.tableExists(table):
        return True
    # Its next contents, which were complete before the switch began, take its name.
    if spark.catalog.tableExists(f"{table}{_NEXT}"):
        spark.sql(f"ALTER TABLE {table}{_NEXT} RENAME TO {table}")
        return True
    return False


def _write_version(df: DataFrame, table: str, partition_by: list[str] | None) -> str:
    """Write ``df`` in full to a new folder beside the table's others; returns its path."""
    spark = df.sparkSession
    namespace, _, name = table.rpartition(".")
    home = spark.catalog.getDatabase(namespace or spark.catalog.currentDatabase()).locationUri
    path = f"{home.rstrip('/')}/{name}-{_uuid.uuid4().hex}"
    df.write.partitionBy(*(partition_by or [])).parquet(path)
    return path


def _create_over(df: DataFrame, table: str, path: str, partition_by: list[str] | None) -> None:
    """Make ``table`` one that reads ``path``; it takes the name when it is complete, so a stop leaves one of both."""
    spark = df.sparkSession
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    partitions = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"DROP TABLE IF EXISTS {table}{_NEXT}")
    spark.sql(f"CREATE TABLE {table}{_NEXT} ({columns}) USING parquet {partitions} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(f"{table}{_NEXT}")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {table}{_NEXT} RENAME TO {table}")


def load_overwrite(df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
    """Full refresh: replace ``table`` with ``df``, which may read ``table`` itself.

    The new contents are complete in a folder of their own before the table points to
    them, so a write that fails or stops leaves the old contents, and a rerun
    starts afresh.  Folders of earlier versions stay for readers that still use them.
    """
    switch_to(df.sparkSession, [(table, df, _write_version(df, table, partition_by), partition_by)])


def overwrite_together(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Replace several tables once the new contents of all of them are written."""
    switch_to(spark, [(table, df, _write_version(df, table, None), None) for table, df in tables.items()])


def switch_to(spark: SparkSession, written: list[tuple[str, DataFrame, str, list[str] | None]]) -> None:
    """Point each table to its new folder; where its columns change, a new table takes its name.

    A stop in between leaves the old or the new contents, if the table is then looked up with :func:`table_exists`.
    """
    for table, df, path, partition_by in written:
        plain = table_exists(spark, table) and not partition_by and not _partition_columns(spark, table)
        if plain and [(f.name, f.dataType) for f in spark.table(table).schema] == [(f.name, f.dataType) for f in df.schema]:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        else:
            _create_over(df, table, path, partition_by)


def materialize(df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
    """Create-table-as-select: fails, writing nothing, if ``table`` already exists."""
    if table_exists(df.sparkSession, table):
        raise ValueError(f"table {table} already exists")
    _create_over(df, table, _write_version(df, table, partition_by), partition_by)


def add_column_if_missing(spark: SparkSession, table: str, name: str, sql_type: str) -> bool:
    """Add an all-NULL column to a stored table; no change if it is present.

    Returns True when the column was added.
    """
    table_exists(spark, table)
    if name in spark.table(table).columns:
        return False
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS (`{name}` {sql_type})")
    return True


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def rewrite_table(spark: SparkSession, table: str, transform: Callable[[DataFrame], DataFrame],
                  partition_by: list[str] | None = None) -> None:
    """Replace the contents of ``table`` with ``transform(current contents)``, as :func:`load_overwrite` does.

    The table keeps its partition columns unless ``partition_by`` says otherwise.
    """
    table_exists(spark, table)
    load_overwrite(transform(spark.table(table)), table, _partition_columns(spark, table) if partition_by is None else partition_by)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions of ``table`` that occur in ``df``, which may read the table itself.

    The rows are complete in a new folder before any partition points there, so a stop leaves each partition with its
    old or its new rows, and running the same again completes the change.
    """
    spark = df.sparkSession
    keys, schema = _partition_columns(spark, table), spark.table(table).schema
    path = _write_version(df.select(*schema.names), table, keys)
    # Partitions are named by a few columns, such as a month or a batch, so this list is short.
    files = spark.read.schema(schema).parquet(path).groupBy(*keys).agg(F.min("_metadata.file_path").alias("_file")).collect()
    for row in files:
        partition = ", ".join(f"`{k}` = '{_NO_VALUE if row[k] is None else row[k]}'" for k in keys)
        folder = unquote(row["_file"].rpartition("/")[0])
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({partition}) LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {table} PARTITION ({partition}) SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
