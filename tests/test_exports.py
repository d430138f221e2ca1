import pytest
"""Round trips through the CSV and workbook decoders, with files built here."""

import csv
import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape as xml_escape

from chatledger.sources import exports

MESSAGE_HEADER = ["uuid", "direction", "masked_from_addr", "masked_addressees", "content", "inserted_at"]
# Invented message rows for the test, with commas, quotes, line breaks, blanks and non-Latin text.
ROWS = [
    ["m1", "inbound", "aa", "bb", 'hello, "world"', dt.datetime(2024, 1, 2, 3, 4, 5)],
    ["m2", "outbound", "bb", "aa", "line one\r\nline two", dt.datetime(2024, 1, 2, 3, 4, 6)],
    ["m3", "inbound", None, "bb", None, dt.datetime(2024, 12, 30, 23, 59, 59)],
    ["m4", "Inbound", "aa", "bb", "  spaced  ", dt.datetime(2025, 1, 1, 0, 0, 0)],
    ["m5", "inbound", "aa", "bb", "नमस्ते 👍", dt.datetime(2023, 5, 1, 0, 0, 1)],
    ["m5", "inbound", "aa", "bb", "नमस्ते 👍", dt.datetime(2023, 5, 1, 0, 0, 1)],
]


def escape(text: str) -> str:
    """XML text with carriage returns as character references, so parsers keep them."""
    return xml_escape(text).replace("\r", "&#13;")


def csv_bytes(header, rows, extra=None):
    buf = io.StringIO(newline="")
    w = csv.writer(buf, lineterminator="\r\n")
    w.writerow(header + ([extra] if extra else []))
    for r in rows:
        cells = ["" if v is None else (v.strftime("%Y-%m-%d %H:%M:%S") if isinstance(v, dt.datetime) else v)
                 for v in r]
        w.writerow(cells + (["note"] if extra else []))
    return buf.getvalue().encode("utf-8")


def serial(t: dt.datetime) -> str:
    return repr((t - dt.datetime(1899, 12, 30)).total_seconds() / 86400.0)


def sheet_xml(header, rows, shared, inline):
    def col(i):
        return chr(65 + i)
    out = ['<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>']
    for r_i, row in enumerate([header] + rows, start=1):
        out.append(f'<row r="{r_i}">')
        for c_i, v in enumerate(row):
            ref = f"{col(c_i)}{r_i}"
            if v is None:
                continue  # an absent cell
            if isinstance(v, dt.datetime):
                out.append(f'<c r="{ref}" s="1"><v>{serial(v)}</v></c>')
            elif inline:
                out.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
            else:
                if v not in shared:
                    shared.append(v)
                out.append(f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>')
        out.append("</row>")
    out.append("</sheetData></worksheet>")
    return "".join(out)


def workbook_bytes(tabs: dict, inline=False):
    shared: list[str] = []
    sheets = {name: sheet_xml(h, rows, shared, inline) for name, (h, rows) in tabs.items()}
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(
            f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, start=1))
        z.writestr("xl/workbook.xml",
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   f"<sheets>{entries}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f"{rels}</Relationships>")
        for i, xml in enumerate(sheets.values(), start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", xml)
        z.writestr("xl/styles.xml",  # style 1 shows a date with its time
                   '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>')
        items = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
        z.writestr("xl/sharedStrings.xml",
                   f'<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">{items}</sst>')
    return buf.getvalue()


def sheet_files(spark, files):
    return spark.createDataFrame(
        [(i, path, fmt, tab, body, dt.datetime(2024, 6, 1)) for i, (path, fmt, tab, body) in enumerate(files)],
        "file_id long, path string, format string, tab string, body binary, exported_at timestamp_ntz")


def as_tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def expected(path, rows):
    return sorted(((path, *r) for r in rows), key=repr)


def test_csv_messages_round_trip(spark):
    files = [("a.csv", "csv", "Messages", csv_bytes(MESSAGE_HEADER, ROWS[:3])),
             ("b.csv", "csv", "Messages", csv_bytes(MESSAGE_HEADER, ROWS[3:], extra="notes")),
             ("s.csv", "csv", "Statuses", csv_bytes(["message_uuid", "status", "timestamp", "inserted_at"], []))]
    got = as_tuples(exports.csv_messages(sheet_files(spark, files)))
    assert got == sorted(expected("a.csv", ROWS[:3]) + expected("b.csv", ROWS[3:]), key=repr)


def test_csv_header_names_include_extra_columns(spark):
    files = [("b.csv", "csv", "Messages", csv_bytes(MESSAGE_HEADER, ROWS[:1], extra="notes"))]
    names = exports.csv_header_names(sheet_files(spark, files), "Messages").first().names
    assert names == MESSAGE_HEADER + ["notes"]


def test_csv_fraction_seconds_parse(spark):
    body = b"message_uuid,status,timestamp,inserted_at\r\nm1,sent,2024-01-01 00:00:00.250,2024-01-01 00:00:01\r\n"
    row = exports.csv_statuses(sheet_files(spark, [("s.csv", "csv", "Statuses", body)])).first()
    assert row.timestamp == dt.datetime(2024, 1, 1, 0, 0, 0, 250000)


def test_workbook_round_trip_shared_and_inline(spark):
    status_rows = [["m1", "sent", dt.datetime(2024, 1, 2, 3, 4, 7), dt.datetime(2024, 1, 2, 3, 4, 8)],
                   ["m1", "Delivered", None, dt.datetime(2024, 1, 2, 3, 5, 0)]]
    files = [
        ("w1.xlsx", "xlsx", None, workbook_bytes({"Messages": (MESSAGE_HEADER, ROWS[:3]),
                                                  "Statuses": (["message_uuid", "status", "timestamp", "inserted_at"],
                                                               status_rows)})),
        ("w2.xlsx", "xlsx", None, workbook_bytes({"Messages": (MESSAGE_HEADER, ROWS[3:])}, inline=True)),
    ]
    sf = sheet_files(spark, files)
    got = as_tuples(exports.workbook_messages(sf))
    assert got == sorted(expected("w1.xlsx", ROWS[:3]) + expected("w2.xlsx", ROWS[3:]), key=repr)
    assert as_tuples(exports.workbook_statuses(sf)) == expected("w1.xlsx", status_rows)


def test_workbook_columns_matched_by_header_name(spark):
    header = ["inserted_at", "content", "uuid", "direction", "masked_addressees", "masked_from_addr", "notes"]
    row = [dt.datetime(2024, 2, 2, 2, 2, 2), "hi", "m9", "inbound", "bb", "aa", "extra"]
    sf = sheet_files(spark, [("w.xlsx", "xlsx", None, workbook_bytes({"Messages": (header, [row])}))])
    got = exports.workbook_messages(sf).first()
    assert (got.uuid, got.masked_from_addr, got.content, got.inserted_at) == ("m9", "aa", "hi", row[0])
    names = exports.workbook_header_names(sf, "Messages").first().names
    assert names == header


def test_serial_rounds_to_nearest_second(spark):
    df = spark.createDataFrame([("45292.49999999",), ("45292.5",), ("2024-01-01 12:00:00",)], "v string")
    got = [r[0] for r in df.select(exports.timestamp_from_serial(df.v)).collect()]
    assert got == [dt.datetime(2024, 1, 1, 12, 0, 0)] * 3


def test_upload_folder_feeds_the_decoders(spark, tmp_path):
    folder = tmp_path / "exports"
    (folder / "2024-01").mkdir(parents=True)
    (folder / "2024-01" / "w.xlsx").write_bytes(workbook_bytes({"Messages": (MESSAGE_HEADER, ROWS)}))
    (folder / "2024-01" / "messages_001.csv").write_bytes(csv_bytes(MESSAGE_HEADER, ROWS[:2]))
    (folder / "readme.txt").write_text("not an export")
    files = exports.read_upload_folder(spark, str(folder))
    assert sorted((r.format, r.tab) for r in files.select("format", "tab").collect()) == [
        ("csv", "Messages"), ("xlsx", None)]
    wb = exports.workbook_messages(files).drop("path")
    assert sorted((tuple(r) for r in wb.collect()), key=repr) == sorted((tuple(r) for r in ROWS), key=repr)
    cm = exports.csv_messages(files).drop("path")
    assert sorted((tuple(r) for r in cm.collect()), key=repr) == sorted((tuple(r) for r in ROWS[:2]), key=repr)


def test_ingest_csv_reads_quoted_multiline_fields(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "a.csv").write_bytes(csv_bytes(MESSAGE_HEADER, ROWS[:3]))
    (folder / "b.csv").write_bytes(csv_bytes(MESSAGE_HEADER, ROWS[3:]))
    schema = ("uuid string, direction string, masked_from_addr string, masked_addressees string, "
              "content string, inserted_at timestamp_ntz")
    got = exports.ingest_csv(spark, str(folder), schema)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted((tuple(r) for r in ROWS), key=repr)


def test_any_name_line_end_and_length_loads_in_full(spark, tmp_path):
    """Invented exports; one field is longer than Python's CSV reader accepts by default."""
    head = "uuid,direction,masked_from_addr,masked_addressees,content,inserted_at"
    rows = [f'{i},inbound,a,b,"{text}",2024-01-01 00:00:0{i}' for i, text in enumerate(["one\ntwo", "x" * 140_000, "three"])]
    (tmp_path / "Export - März.CSV").write_bytes("\n".join([head, *rows[:2]]).encode("utf-8-sig"))
    (tmp_path / "b.csv").write_bytes("\r\n".join([head, rows[2]]).encode())
    assert sorted(len(r.content) for r in exports.csv_messages(exports.read_upload_folder(spark, str(tmp_path))).collect()) == [5, 7, 140_000]
    assert exports.ingest_csv(spark, str(tmp_path), "uuid long, content string").where("length(content) = 7").first().content == "one\ntwo"
    (tmp_path / "other.csv").write_text("a,b\n1,2\n")
    with pytest.raises(Exception, match="other.csv"):
        exports.read_upload_folder(spark, str(tmp_path)).collect()


def test_phonetic_guides_are_not_text():
    ns = exports._MAIN_NS[1:-1]
    item = exports.ElementTree.fromstring(f'<si xmlns="{ns}"><r><t>A</t></r><r><t>B</t></r><rPh sb="0" eb="1"><t>zz</t></rPh></si>')
    assert exports._text_of(item) == "AB"
