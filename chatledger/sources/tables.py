"""Readers for the raw tables kept as Parquet in a data folder.

A data folder holds one ``<name>.parquet`` file or directory per table:
``raw_messages``, ``raw_statuses``, ``sheet_files`` and ``upload_files``.  Columns are read
as stored; extra message columns pass through every operator unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "raw_messages"
STATUSES = "raw_statuses"
SHEET_FILES = "sheet_files"
UPLOAD_FILES = "upload_files"

# Columns every operator relies on; any others pass through.
MESSAGE_COLUMNS = ("uuid", "direction", "masked_from_addr", "masked_addressees", "content", "inserted_at")
STATUS_COLUMNS = ("message_uuid", "status", "timestamp", "inserted_at")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``raw_messages`` table: one row per exported message row."""
    return read_table(spark, data_dir, MESSAGES)


def read_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``raw_statuses`` table: one row per delivery-status event."""
    return read_table(spark, data_dir, STATUSES)


def read_sheet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``sheet_files`` table: one row per uploaded export file (xlsx or csv)."""
    return read_table(spark, data_dir, SHEET_FILES)
