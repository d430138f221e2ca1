"""Decode uploaded spreadsheet exports (CSV and xlsx) into typed raw rows.

The ``sheet_files`` table holds one row per uploaded file with its bytes in
``body``.  Spark has no xlsx source and cannot split a quoted, multi-line CSV
held in a column, so each file is decoded whole inside a task with
``mapInArrow``: a file is a record, many files spread over many tasks.  The
decoders only split records into named text cells; typing (timestamps, date
serials) is done afterwards with Spark expressions.

Decoded rows carry ``path`` (the file's upload path), ``row_number`` (1 for
the first record after the header) and ``cells``, a map from header name to
the cell's text (NULL for an empty or absent cell).
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import itertools
import math
import posixpath
import re
import sys
import zipfile
from typing import IO, Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The decoders run in executor Python workers.  Pickling this module's
# functions by value means executors need only the standard library and
# pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Decoded records that leave a task at once.
ROWS_PER_BATCH = 5_000

DECODED_SCHEMA = "path string, row_number long, cells map<string,string>"
HEADER_SCHEMA = "path string, names array<string>"
_ARROW_DECODED = pa.schema([
    ("path", pa.string()), ("row_number", pa.int64()), ("cells", pa.map_(pa.string(), pa.string())),
])
_ARROW_HEADERS = pa.schema([("path", pa.string()), ("names", pa.list_(pa.string()))])

MESSAGE_TEXT_COLUMNS = ("uuid", "direction", "masked_from_addr", "masked_addressees", "content")
MESSAGE_TIME_COLUMNS = ("inserted_at",)
STATUS_TEXT_COLUMNS = ("message_uuid", "status")
STATUS_TIME_COLUMNS = ("timestamp", "inserted_at")

_MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"


# --- CSV -----------------------------------------------------------------------

def _csv_records(body: bytes) -> Iterator[list[str]]:
    """RFC 4180 records of one UTF-8 file; quoted fields keep commas, quotes and line breaks."""
    csv.field_size_limit(sys.maxsize)
    text = body.decode("utf-8-sig")
    for record in csv.reader(io.StringIO(text, newline=""), strict=False):
        if record:
            yield record


def _record_batches(records: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Decoded ``path, row_number, cells`` in batches of bounded size, however large a file is."""
    while rows := list(itertools.islice(records, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW_DECODED)], schema=_ARROW_DECODED)


def _decode_csv_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def decoded() -> Iterator[tuple]:
        for batch in batches:
            for path, body in zip(batch.column("path"), batch.column("body")):
                records = _csv_records(body.as_py())
                header = next(records, [])
                for n, record in enumerate(records, start=1):
                    yield path.as_py(), n, [(name, (record[i] if i < len(record) and record[i] != "" else None))
                                            for i, name in enumerate(header)]

    yield from _record_batches(decoded())


def _csv_header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths, names = [], []
        for path, body in zip(batch.column("path").to_pylist(), batch.column("body").to_pylist()):
            header = next(_csv_records(body), None)
            if header is not None:
                paths.append(path)
                names.append(header)
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(names, pa.list_(pa.string()))],
                                         schema=_ARROW_HEADERS)


def csv_files(sheet_files: DataFrame, tab: str) -> DataFrame:
    """CSV uploads holding ``tab`` (``'Messages'`` or ``'Statuses'``)."""
    return sheet_files.where((F.col("format") == "csv") & (F.col("tab") == tab)).select("path", "body")


def _spread(files: DataFrame) -> DataFrame:
    """Deal files to tasks one by one; a scan would leave many small files, slow to decode, in one task."""
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")


def decode_csv(sheet_files: DataFrame, tab: str) -> DataFrame:
    """One row per CSV record of the ``tab`` files: ``path, row_number, cells``."""
    return _spread(csv_files(sheet_files, tab)).mapInArrow(_decode_csv_batches, DECODED_SCHEMA)


def csv_header_names(sheet_files: DataFrame, tab: str) -> DataFrame:
    """``path, names``: the header of every ``tab`` CSV file."""
    return csv_files(sheet_files, tab).mapInArrow(_csv_header_batches, HEADER_SCHEMA)


# --- xlsx ----------------------------------------------------------------------

def _column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as ``'AB12'``."""
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _text_of(node) -> str:
    """Concatenated ``<t>`` text of a shared-string item or inline string (rich runs included, phonetic guides not)."""
    return "".join(t.text or "" for part in node if part.tag != f"{_MAIN_NS}rPh" for t in part.iter(f"{_MAIN_NS}t"))


def _nodes(stream: IO[bytes], tag: str) -> Iterator[ElementTree.Element]:
    """The elements called ``tag``, one by one as the stream is read; each is dropped before the next, so memory stays flat."""
    above: list[ElementTree.Element] = []
    for event, node in ElementTree.iterparse(stream, ("start", "end")):
        if event == "start":
            above.append(node)
            continue
        above.pop()
        if node.tag == tag:
            yield node
            above[-1].clear()


# Number formats that show a date or a time; formats above 163 are the workbook's own.
_DATE_FORMATS = frozenset([*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)])
_NOT_PLACEHOLDERS = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.|_.')


class Workbook:
    """The worksheets of an xlsx file, read piece by piece."""

    def __init__(self, body: bytes) -> None:
        self._zip = zipfile.ZipFile(io.BytesIO(body))
        self._shared: list[str] = []
        self._more_shared = self._read_shared()
        self._dates = self._date_styles()
        targets = {rel.get("Id"): rel.get("Target", "") for rel in self._part("xl/_rels/workbook.xml.rels").iter(f"{_PKG_REL_NS}Relationship")}
        #: The archive member of each worksheet, by tab name.
        self.tabs = {sheet.get("name"): posixpath.normpath(posixpath.join("/xl", targets.get(sheet.get(f"{_REL_NS}id"), ""))).lstrip("/")
                     for sheet in self._part("xl/workbook.xml").iter(f"{_MAIN_NS}sheet")}

    def _part(self, name: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._zip.read(name)) if name in self._zip.namelist() else ElementTree.Element("none")

    def _date_styles(self) -> set[str]:
        """Numbers of the cell styles that show a date or a time."""
        styles = self._part("xl/styles.xml")
        own = {f.get("numFmtId"): _NOT_PLACEHOLDERS.sub("", f.get("formatCode", "")).lower() for f in styles.iter(f"{_MAIN_NS}numFmt")}
        cells = styles.find(f"{_MAIN_NS}cellXfs")
        formats = [] if cells is None else [cell.get("numFmtId", "0") for cell in cells]
        return {str(i) for i, f in enumerate(formats) if set("ymdhs") & set(own.get(f, "")) or int(f) in _DATE_FORMATS}

    def _read_shared(self) -> Iterator[str]:
        if "xl/sharedStrings.xml" in self._zip.namelist():
            yield from map(_text_of, _nodes(self._zip.open("xl/sharedStrings.xml"), f"{_MAIN_NS}si"))

    def _text(self, cell: ElementTree.Element) -> str | None:
        kind = cell.get("t")
        if kind == "inlineStr":
            node = cell.find(f"{_MAIN_NS}is")
            return _text_of(node) if node is not None else None
        value = cell.findtext(f"{_MAIN_NS}v")
        if value and kind == "s":
            while len(self._shared) <= int(value):
                self._shared.append(next(self._more_shared))
            return self._shared[int(value)]
        if value and kind in (None, "n") and cell.get("s") in self._dates:
            return _date_text(value)
        return value or None

    def rows(self, tab: str) -> Iterator[dict[int, str | None]]:
        """Rows of a tab as {column index: text}; nothing if the workbook lacks it.  Date-time cells give ``YYYY-MM-DD HH:MM:SS``."""
        if self.tabs.get(tab) not in self._zip.namelist():
            return
        for row in _nodes(self._zip.open(self.tabs[tab]), f"{_MAIN_NS}row"):
            yield {_column_index(cell.get("r")) if cell.get("r") else place: self._text(cell) for place, cell in enumerate(row.iter(f"{_MAIN_NS}c"))}


def _date_text(serial: str) -> str:
    """A date-time cell's days since 1899-12-30 as text, to the nearest second; the number itself if it is no date."""
    try:
        return str(dt.datetime(1899, 12, 30) + dt.timedelta(seconds=math.floor(float(serial) * 86400 + 0.5)))
    except (ValueError, OverflowError):
        return serial


def _sheet_rows(body: bytes, sheet_name: str) -> Iterator[dict[int, str | None]]:
    """Rows of one worksheet as {column index: text}; nothing if the sheet is missing."""
    return Workbook(body).rows(sheet_name)


def _decode_xlsx_batches(sheet_name: str):
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, body in zip(batch.column("path"), batch.column("body")):
                sheet = _sheet_rows(body.as_py(), sheet_name)
                names = {i: name for i, name in next(sheet, {}).items() if name}
                for n, values in enumerate(sheet, start=1):
                    yield path.as_py(), n, [(name, (values.get(i) if values.get(i) != "" else None)) for i, name in sorted(names.items())]

    return lambda batches: _record_batches(decoded(batches))


def _xlsx_header_batches(sheet_name: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, names = [], []
            for path, body in zip(batch.column("path").to_pylist(), batch.column("body").to_pylist()):
                header = next(_sheet_rows(body, sheet_name), None)
                if header is not None:
                    paths.append(path)
                    names.append([name for _, name in sorted(header.items()) if name])
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(names, pa.list_(pa.string()))],
                                             schema=_ARROW_HEADERS)
    return decode


def xlsx_files(sheet_files: DataFrame) -> DataFrame:
    return sheet_files.where(F.col("format") == "xlsx").select("path", "body")


def decode_workbooks(sheet_files: DataFrame, sheet_name: str) -> DataFrame:
    """One row per data row of the ``sheet_name`` tab of every workbook: ``path, row_number, cells``."""
    return _spread(xlsx_files(sheet_files)).mapInArrow(_decode_xlsx_batches(sheet_name), DECODED_SCHEMA)


def workbook_header_names(sheet_files: DataFrame, sheet_name: str) -> DataFrame:
    """``path, names``: the header row of the ``sheet_name`` tab of every workbook that has it."""
    return xlsx_files(sheet_files).mapInArrow(_xlsx_header_batches(sheet_name), HEADER_SCHEMA)


# --- typing --------------------------------------------------------------------

_SERIAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def timestamp_from_text(text: Column) -> Column:
    """``'YYYY-MM-DD HH:MM:SS[.fraction]'`` text as ``timestamp_ntz``; NULL when it does not parse."""
    return text.try_cast("timestamp_ntz")


def timestamp_from_serial(text: Column) -> Column:
    """A spreadsheet date-time cell: days since 1899-12-30, rounded to the nearest second.

    Cells that hold date-time text instead of a number are parsed as text.
    """
    seconds = F.round(text.try_cast("double") * F.lit(86400.0)).cast("long")
    epoch = F.lit("1899-12-30 00:00:00").cast("timestamp_ntz")
    as_serial = F.timestamp_add("SECOND", seconds, epoch)
    return F.when(text.rlike(_SERIAL), as_serial).otherwise(timestamp_from_text(text))


def typed_rows(decoded: DataFrame, text_columns, time_columns, time_parser) -> DataFrame:
    """``path`` plus the named columns, read from ``cells`` by header name."""
    cells = F.col("cells")
    return decoded.select(
        "path",
        *[cells.getItem(c).alias(c) for c in text_columns],
        *[time_parser(cells.getItem(c)).alias(c) for c in time_columns],
    )


def csv_messages(sheet_files: DataFrame) -> DataFrame:
    """Typed message rows of every CSV export of the Messages tab."""
    return typed_rows(decode_csv(sheet_files, "Messages"), MESSAGE_TEXT_COLUMNS, MESSAGE_TIME_COLUMNS,
                      timestamp_from_text)


def csv_statuses(sheet_files: DataFrame) -> DataFrame:
    """Typed status rows of every CSV export of the Statuses tab."""
    return typed_rows(decode_csv(sheet_files, "Statuses"), STATUS_TEXT_COLUMNS, STATUS_TIME_COLUMNS,
                      timestamp_from_text)


def workbook_messages(sheet_files: DataFrame) -> DataFrame:
    """Typed message rows of the Messages tab of every workbook."""
    return typed_rows(decode_workbooks(sheet_files, "Messages"), MESSAGE_TEXT_COLUMNS, MESSAGE_TIME_COLUMNS,
                      timestamp_from_serial)


def workbook_statuses(sheet_files: DataFrame) -> DataFrame:
    """Typed status rows of the Statuses tab of every workbook (workbooks without it add nothing)."""
    return typed_rows(decode_workbooks(sheet_files, "Statuses"), STATUS_TEXT_COLUMNS, STATUS_TIME_COLUMNS,
                      timestamp_from_serial)


# --- exports as files in a folder ------------------------------------------------

def read_upload_folder(spark, folder: str, csv_tab: str | None = None) -> DataFrame:
    """A folder of exported ``.xlsx`` / ``.csv`` files as rows in the ``sheet_files`` layout.

    Files are listed and read by Spark's ``binaryFile`` source (recursively),
    so the decoders above apply unchanged.  Names may be anything and extensions in either
    case.  ``csv_tab`` names the tab the CSV files hold; without it a file's header
    tells, and reading fails with the file's path if the header fits neither tab.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.{[xX][lL][sS][xX],[cC][sS][vV]}")
        .load(folder)
    )
    name = F.lower(F.element_at(F.split(F.col("path"), "/"), -1))
    fmt = F.when(name.endswith(".xlsx"), F.lit("xlsx")).otherwise(F.lit("csv"))
    first_line = F.regexp_extract(F.decode(F.substring("content", 1, 10_000), "UTF-8"), r"^\uFEFF?([^\r\n]*)", 1)
    names = F.split(F.translate(first_line, '"', ""), ",")
    inferred = (F.when(F.array_contains(names, "message_uuid"), F.lit("Statuses"))
                .when(F.array_contains(names, "uuid"), F.lit("Messages"))
                .otherwise(F.raise_error(F.concat(F.lit("neither messages nor statuses: "), F.col("path")))))
    tab = F.when(fmt == "csv", F.lit(csv_tab) if csv_tab else inferred)
    return files.select(
        F.col("path"), fmt.alias("format"), tab.alias("tab"), F.col("content").alias("body"),
        F.col("modificationTime").cast("timestamp_ntz").alias("exported_at"),
    )


def ingest_csv(spark, path: str, schema: str) -> DataFrame:
    """CSV exports of one tab with the declared column types, read by header name.

    Quoted fields may hold commas, doubled quotes and line breaks, which stay as written;
    records may end in CR LF or LF.  Each file is read by one task, many files in parallel.
    Empty fields are NULL, and a field that its type can't hold fails the job.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", F.col("content").alias("body"))
    decoded = _spread(files).mapInArrow(_decode_csv_batches, DECODED_SCHEMA)
    return decoded.select(*[F.col("cells")[f.name].cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)])
