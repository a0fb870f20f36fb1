"""Ingestion of scraped case workbooks (.xlsx) as a Spark job.

Spark lists the folder with the `binaryFile` source; each workbook is one
row holding the file's bytes, and `mapInArrow` decodes workbooks on the
executors into Arrow batches of the raw case schema. A workbook cannot be
split, so parallelism comes from the number of files: the file rows are
spread over at least the cluster's parallelism before decoding, and one
Arrow batch is produced per workbook.

The decoder reads the first sheet of the workbook (zip of XML parts) with
a streaming XML parser: shared strings, inline strings, formula strings,
numbers, booleans and date-formatted numbers (written as dd/MM/yyyy text).
Absent cells are null; a text cell keeps its text exactly, even when it is
empty. The first row is the header; only the nine known headers are kept
and renamed. Rows without any of the nine cells are skipped.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litigia.schemas import RAW_TEXT_COLUMNS, WORKBOOK_HEADERS, WORKBOOK_ROWS
from litigia.sources.tables import at_least_partitions

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
# Built-in number formats that display dates.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = _dt.date(1899, 12, 30)

HEADER_TO_COLUMN = dict(zip(WORKBOOK_HEADERS, RAW_TEXT_COLUMNS))


def _unescape(text: str) -> str:
    """Decode the _xHHHH_ escapes workbooks use for characters XML cannot hold."""
    return _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text)


def _text_of(element) -> str:
    """Concatenated text of all <t> children (plain or rich-text runs)."""
    return "".join(t.text or "" for t in element.iter(f"{_MAIN}t"))


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = sheet.get(f"{_REL}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_unescape(_text_of(si)) for si in root.iter(f"{_MAIN}si")]


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {}
    for fmt in root.iter(f"{_MAIN}numFmt"):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = any(ch in code for ch in "dy") or ("m" in code and "h" not in code)
    dates = set()
    xfs = root.find(f"{_MAIN}cellXfs")
    for i, xf in enumerate(xfs.findall(f"{_MAIN}xf") if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            dates.add(i)
    return dates


def _number_text(raw: str, is_date: bool) -> str:
    value = float(raw)
    if is_date:
        day = _EXCEL_EPOCH + _dt.timedelta(days=int(value))
        return day.strftime("%d/%m/%Y")
    return str(int(value)) if value.is_integer() and "e" not in raw.lower() else raw


def _cell_value(cell, shared: list[str], date_styles: set[int]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(f"{_MAIN}is")
        return _unescape(_text_of(inline)) if inline is not None else None
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "str":
        return _unescape(v.text)
    if kind == "b":
        return "TRUE" if v.text.strip() == "1" else "FALSE"
    if kind == "e":
        return v.text
    return _number_text(v.text, int(cell.get("s", "0")) in date_styles)


def decode_workbook(content: bytes) -> Iterator[tuple[int, dict[str, str | None]]]:
    """(sheet row number, {column: value}) for each non-empty data row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _shared_strings(zf)
        date_styles = _date_styles(zf)
        with zf.open(_first_sheet_path(zf)) as sheet:
            header: dict[int, str] | None = None
            next_row = 1
            for _, element in ET.iterparse(sheet, events=("end",)):
                if element.tag != f"{_MAIN}row":
                    continue
                row_number = int(element.get("r", next_row))
                next_row = row_number + 1
                values: dict[int, str | None] = {}
                for position, cell in enumerate(element.findall(f"{_MAIN}c")):
                    ref = cell.get("r")
                    index = _column_index(ref) if ref else position
                    values[index] = _cell_value(cell, shared, date_styles)
                element.clear()
                if header is None:
                    header = {
                        i: HEADER_TO_COLUMN[v.strip()]
                        for i, v in values.items()
                        if v is not None and v.strip() in HEADER_TO_COLUMN
                    }
                    continue
                record = {name: values.get(i) for i, name in header.items()}
                if any(v is not None for v in record.values()):
                    yield row_number, record


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [pa.field(c, pa.string()) for c in RAW_TEXT_COLUMNS]
        + [pa.field("arquivo_origem", pa.string()), pa.field("linha_planilha", pa.int64())]
    )
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, content in zip(paths, contents):
            name = path.rstrip("/").rsplit("/", 1)[-1]
            columns: dict[str, list] = {c: [] for c in schema.names}
            for row_number, record in decode_workbook(content):
                for c in RAW_TEXT_COLUMNS:
                    columns[c].append(record.get(c))
                columns["arquivo_origem"].append(name)
                columns["linha_planilha"].append(row_number)
            yield pa.RecordBatch.from_pydict(columns, schema=schema)


def read_workbooks(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.xlsx",
    min_partitions: int | None = None,
) -> DataFrame:
    """All data rows of the workbooks in `folder`, with the raw text columns, file name and sheet row."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "content")
    files = at_least_partitions(files, min_partitions or spark.sparkContext.defaultParallelism)
    return files.mapInArrow(_decode_batches, WORKBOOK_ROWS).select(
        *[F.col(f.name) for f in WORKBOOK_ROWS.fields]
    )
