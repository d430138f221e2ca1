"""Decode a folder of mixed exports, where only a file's contents tell what it holds.

A workbook's Messages tab and a CSV file with the column ``uuid`` hold messages; a Statuses tab and a CSV file with
``message_uuid`` hold statuses.  Each file is decoded once, by one task.  The types of columns that only some exports have
follow from all their values: every task reports what it found, and Spark merges the findings.
"""

from __future__ import annotations

import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.sources import exports
from chatledger.sources.tables import MESSAGES, STATUSES

# As the decoders of single files, these functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Columns that each table always has, with their types.
COLUMNS = {
    MESSAGES: {"uuid": "string", "direction": "string", "masked_from_addr": "string", "masked_addressees": "string", "content": "string", "inserted_at": "timestamp_ntz",
               "message_type": "string", "external_id": "string"},
    STATUSES: {"message_uuid": "string", "status": "string", "timestamp": "timestamp_ntz", "inserted_at": "timestamp_ntz"},
}
_TABS = {"Messages": MESSAGES, "Statuses": STATUSES}
_IDS = {"uuid": MESSAGES, "message_uuid": STATUSES}

_DECODED = pa.schema([("file_id", pa.int64()), ("uploaded_at", pa.timestamp("us")), ("table_name", pa.string()), ("row_number", pa.int64()), ("cells", pa.map_(pa.string(), pa.string()))])


def file_records(path: str, body: bytes) -> Iterator[tuple[str, int, list[tuple[str, str | None]]]]:
    """Table, row number and named cells of every record; row 0 is the header.  Fails with the path if the file fits no table."""
    try:
        if body.startswith(b"PK"):
            book = exports.Workbook(body)
            parts = [(table, (list(map(row.get, range(max(row, default=-1) + 1))) for row in book.rows(tab))) for tab, table in _TABS.items() if tab in book.tabs]
        else:
            records = exports._csv_records(body)
            header = next(records, [])
            parts = [(table, (r for part in ([header], records) for r in part)) for name, table in _IDS.items() if name in header][:1]
        if not parts:
            raise ValueError("it holds neither messages nor statuses")
        for table, rows in parts:
            names = next(rows, [])
            yield table, 0, [(name, None) for name in names if name]
            for number, values in enumerate(rows, 1):
                yield table, number, [(name, values[i] or None if i < len(values) else None) for i, name in enumerate(names) if name]
    except (ValueError, zipfile.BadZipFile, SyntaxError) as wrong:
        raise ValueError(f"cannot load {path}: {wrong}") from wrong


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _DECODED)], schema=_DECODED)

    rows, size = [], 0
    for batch in batches:
        for file_id, path, uploaded_at, body in zip(*(batch.column(c) for c in ("file_id", "path", "uploaded_at", "body"))):
            for table, number, cells in file_records(path.as_py(), body.as_py()):
                rows.append((file_id.as_py(), uploaded_at.as_py(), table, number, cells))
                size += sum(len(value or "") for _, value in cells)
                if len(rows) >= exports.ROWS_PER_BATCH or size > 1 << 24:
                    yield batch_of(rows)
                    rows, size = [], 0
    if rows:
        yield batch_of(rows)


def decode(upload_files: DataFrame) -> DataFrame:
    """``file_id, uploaded_at, table_name, row_number, cells`` of every record in ``upload_files`` (batch or stream)."""
    files = upload_files.select("file_id", "path", "uploaded_at", "body")
    if not files.isStreaming:
        files = exports._spread(files)
    return files.mapInArrow(_decode, "file_id long, uploaded_at timestamp_ntz, table_name string, row_number long, cells map<string,string>")


def column_types(decoded: DataFrame) -> dict[str, dict[str, str]]:
    """For each table its columns and their types: the ones it always has, then any others by name."""
    value = F.col("value")
    whole = value.rlike("^-?[0-9]+$") & value.try_cast("long").isNotNull()
    moment = value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}") & value.try_cast("timestamp_ntz").isNotNull()
    always = F.create_map(*[part for table, columns in COLUMNS.items() for part in (F.lit(table), F.array(*map(F.lit, columns)))])
    extra = F.map_filter("cells", lambda name, _: ~F.array_contains(always[F.col("table_name")], name))
    found = decoded.select("table_name", F.explode(extra).alias("name", "value")).groupBy("table_name", "name").agg(
        *[F.coalesce(F.bool_and(F.when(value.isNotNull(), fits)), F.lit(False)).alias(kind) for kind, fits in (("whole", whole), ("moment", moment))])
    types = {table: dict(columns) for table, columns in COLUMNS.items()}
    for row in found.orderBy("name").collect():
        types[row["table_name"]][row["name"]] = "bigint" if row["whole"] else "timestamp_ntz" if row["moment"] else "string"
    return types


def typed(types: dict[str, str]) -> list[Column]:
    """The columns of a table, read from ``cells`` by header name."""

    def column(name: str, kind: str) -> Column:
        text = F.col("cells").getItem(name)
        return (exports.timestamp_from_serial(text) if kind == "timestamp_ntz" else text.cast(kind)).alias(name)

    return [column(name, kind) for name, kind in types.items()]
