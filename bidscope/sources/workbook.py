"""Rows of the first worksheet of landed xlsx attachments, read on executors.

An xlsx file is a zip archive of XML parts.  Each task opens the archives of its
rows with the standard library and streams the first worksheet, stopping after
``limit`` row elements, and then the shared strings that those rows refer to, so
memory per file is bounded by the rows read.
A file that is not a readable archive with a worksheet yields one row with an
``error`` instead of failing the job.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from bidscope.sources import ship_with_tasks, small_frames

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
WORKBOOK_ROWS_SCHEMA = (
    "fetch_id long, attachment_url string, row_idx int, cells map<string,string>, error string"
)
_WS = re.compile(r"[\s\x1c-\x1f]+")
_SHEET = re.compile(r"xl/worksheets/[^/]+\.xml")
_COLUMN = re.compile(r"[A-Za-z]*")


def _clean(text: str) -> str:
    return _WS.sub(" ", text).strip()


def _elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[ET.Element]:
    """Each finished ``tag`` element of an archive part; emptied once the caller has moved on."""
    with archive.open(part) as stream:
        for _, element in ET.iterparse(stream):
            if element.tag == NS + tag:
                yield element
                element.clear()


def _joined_text(element: ET.Element) -> str:
    return "".join(t.text or "" for t in element.iter(NS + "t"))


def _shared_texts(archive: zipfile.ZipFile, wanted: set[int]) -> dict[int, str]:
    """The wanted entries of the shared-string table, streamed up to the last of them."""
    found: dict[int, str] = {}
    if wanted and "xl/sharedStrings.xml" in archive.namelist():
        for number, entry in enumerate(_elements(archive, "xl/sharedStrings.xml", "si")):
            if number in wanted:
                found[number] = _joined_text(entry)
                if len(found) == len(wanted):
                    break
    return found


def read_sheet_rows(content: bytes | None, limit: int = 300) -> tuple[list[dict[str, str]] | None, str | None]:
    """``(rows, error)``: up to ``limit`` rows as column-letter → cleaned text maps.

    The sheet is read first, keeping references to shared strings as numbers;
    then only those strings are picked from the table.
    """
    if content is None:
        return None, "empty content"
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet = next(filter(_SHEET.fullmatch, archive.namelist()), None)
            if sheet is None:
                return None, "no worksheet"
            grid: list[list[tuple[str, str | int]]] = []
            for row in islice(_elements(archive, sheet, "row"), limit):
                grid.append([(_COLUMN.match(cell.get("r", ""))[0], _cell_value(cell)) for cell in row.iter(NS + "c")])
            texts = _shared_texts(archive, {v for row in grid for _, v in row if isinstance(v, int)})
        resolved = ([(column, _clean(texts.get(v, str(v)) if isinstance(v, int) else v)) for column, v in row] for row in grid)
        return [{column: text for column, text in row if text} for row in resolved], None
    except Exception as problem:
        return None, f"{type(problem).__name__}: {problem}"


def _cell_value(cell: ET.Element) -> str | int:
    """Inline text, the number of a shared string, or the value as written."""
    if (inline := cell.find(NS + "is")) is not None:
        return _joined_text(inline)
    written = cell.findtext(NS + "v") or ""
    return int(written) if cell.get("t") == "s" and written.isdigit() else written


def workbook_rows(workbooks: DataFrame, limit: int = 300) -> DataFrame:
    """One row per worksheet row (``row_idx`` from 0), or one error row per bad file."""

    def rows_of(pdf: pd.DataFrame) -> Iterator[tuple]:
        for fid, url, content, err in zip(pdf["fetch_id"], pdf["attachment_url"], pdf["content"], pdf["error"]):
            if err is not None and not (isinstance(err, float) and pd.isna(err)):
                yield int(fid), url, None, None, f"fetch error: {err}"
                continue
            rows, error = read_sheet_rows(content, limit)
            if error is not None:
                yield int(fid), url, None, None, error
                continue
            for i, cells in enumerate(rows):
                yield int(fid), url, i, cells, None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from small_frames((row for pdf in batches for row in rows_of(pdf)),
                                ["fetch_id", "attachment_url", "row_idx", "cells", "error"])

    src = workbooks.select("fetch_id", "attachment_url", "content", "error")
    return src.mapInPandas(run, WORKBOOK_ROWS_SCHEMA)


ship_with_tasks(__name__)
