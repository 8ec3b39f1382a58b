"""Read report workbooks (.xlsx) into raw report rows.

Each workbook is one binary file; executors decode them in parallel with
``mapInArrow`` (a workbook cannot be split, so parallelism comes from the
number of files).  Only the first sheet is read, its first row is the header,
blank cells are null and date-formatted cells become ISO dates.  The result has
the raw report schema ``(file, file_seq, row_no, cells)``.

A sheet is read row by row, so a task's memory follows the widest row and the
workbook's table of different texts, not its number of rows.  Every sheet is
read twice: once to know that it is whole, then for its rows.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass, field
from decimal import Decimal
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Built-in number formats that display dates.
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
# Day nought of the two date systems; the older one has a 29 February 1900 that never was.
DAY_NOUGHT = {False: dt.date(1899, 12, 30), True: dt.date(1904, 1, 1)}
ROWS_TOGETHER = 5000

UNREADABLE, EMPTY = "ilegible", "vacio"
_DECODED = "file string, file_seq long, row_no long, cells map<string,string>, falta string"


def _name(element: ET.Element) -> str:
    """An element's name without its namespace, which differs between kinds of workbook."""
    return element.tag.rpartition("}")[2]


def _elements(z: zipfile.ZipFile, part: str, name: str) -> Iterator[ET.Element]:
    """The elements of one name in a part of the workbook, each forgotten once the next is read."""
    with z.open(part) as stream:
        open_elements: list[ET.Element] = []
        for event, element in ET.iterparse(stream, ("start", "end")):
            if event == "start":
                open_elements.append(element)
                continue
            open_elements.pop()
            if _name(element) == name:
                yield element
                for parent in open_elements[-1:]:
                    parent.remove(element)


def _text(element: ET.Element) -> str:
    """The text of a string item or an inline string: plain, or in formatted runs; phonetic hints are no text."""
    runs = [part for child in element for part in (child if _name(child) == "r" else [child])]
    return "".join(part.text or "" for part in runs if _name(part) == "t")


def _is_date_code(code: str) -> bool:
    plain = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return bool(re.search(r"[dmy]", plain)) and "general" not in plain


def _column(reference: str) -> int:
    """The number of a cell's column, from 1: A, B, ..., Z, AA."""
    number = 0
    for letter in re.match(r"[A-Za-z]+", reference).group(0).upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _number_text(raw: str) -> str:
    """The shortest plain decimal for a stored number."""
    text = format(Decimal(repr(float(raw))), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


@dataclass
class Workbook:
    """The first sheet of a workbook, with what is needed to read its cells."""

    archive: zipfile.ZipFile
    sheet: str = ""
    strings: list[str] = field(default_factory=list)
    date_styles: set[int] = field(default_factory=set)
    from_1904: bool = False

    @classmethod
    def of(cls, content: bytes) -> Workbook:
        book = cls(zipfile.ZipFile(io.BytesIO(content)))
        parts = set(book.archive.namelist())
        for setting in _elements(book.archive, "xl/workbook.xml", "workbookPr"):
            book.from_1904 = setting.get("date1904") in ("1", "true")
        first = next(_elements(book.archive, "xl/workbook.xml", "sheet"))
        link = next(value for key, value in first.items() if key.endswith("}id"))
        targets = {rel.get("Id"): rel.get("Target") for rel in _elements(book.archive, "xl/_rels/workbook.xml.rels", "Relationship")}
        target = targets[link].lstrip("/")
        book.sheet = target if target.startswith("xl/") else f"xl/{target}"
        if "xl/sharedStrings.xml" in parts:
            book.strings = [_text(item) for item in _elements(book.archive, "xl/sharedStrings.xml", "si")]
        if "xl/styles.xml" in parts:
            book.date_styles = book._date_styles()
        return book

    def _date_styles(self) -> set[int]:
        own = {int(f.get("numFmtId")): f.get("formatCode", "") for f in _elements(self.archive, "xl/styles.xml", "numFmt")}
        styles = next(_elements(self.archive, "xl/styles.xml", "cellXfs"), [])
        formats = [int(style.get("numFmtId", "0")) for style in styles]
        return {at for at, used in enumerate(formats) if used in DATE_FORMAT_IDS or _is_date_code(own.get(used, ""))}

    def _date_text(self, raw: str) -> str:
        """A day number as an ISO date, or as the number it is where the calendar has no such day."""
        days = int(float(raw))
        if not self.from_1904 and days < 61:
            days += 1
            if not 2 <= days <= 60:
                return _number_text(raw)
        try:
            return (DAY_NOUGHT[self.from_1904] + dt.timedelta(days=days)).isoformat()
        except OverflowError:
            return _number_text(raw)

    def _cell(self, cell: ET.Element) -> str | None:
        kind = cell.get("t", "n")
        parts = {_name(part): part for part in cell}
        if kind == "inlineStr":
            return _text(parts["is"]) if "is" in parts else None
        value = parts["v"].text if "v" in parts else None
        if value is None:
            return None
        if kind == "s":
            return self.strings[int(value)]
        if kind == "b":
            return "TRUE" if value == "1" else "FALSE"
        if kind == "d":
            return value[:10]
        if kind != "n":
            return value
        return self._date_text(value) if int(cell.get("s", "0")) in self.date_styles else _number_text(value)

    def rows(self) -> Iterator[tuple[int, dict[str, str | None]]]:
        """Sheet row number and header -> cell text of every row with a filled cell below the header.

        Rows and cells that don't say where they are follow the one before.
        """
        header: dict[int, str] | None = None
        number = 0
        for row in _elements(self.archive, self.sheet, "row"):
            number = int(row.get("r", number + 1))
            values, column = {}, 0
            for cell in row:
                if _name(cell) == "c":
                    column = _column(cell.get("r")) if cell.get("r") else column + 1
                    values[column] = self._cell(cell)
            if header is None:
                header = {at: text for at, text in values.items() if text not in (None, "")}
                continue
            cells = {name: values.get(at) for at, name in header.items()}
            if any(text not in (None, "") for text in cells.values()):
                yield number, cells


def _fault(content: bytes) -> str | None:
    """What keeps a file from giving rows: it can't be read to the end, or has no data rows."""
    try:
        return None if sum(1 for _ in Workbook.of(content).rows()) else EMPTY
    except Exception:  # whatever is wrong with one file from outside must not stop the others
        return UNREADABLE


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.string()]
    names = ["file", "file_seq", "row_no", "cells", "falta"]
    for batch in batches:
        for at in range(len(batch)):
            file = batch.slice(at, 1).to_pylist()[0]
            fault = _fault(file["content"])
            rows = iter([(None, None)]) if fault else ((number, list(cells.items())) for number, cells in Workbook.of(file["content"]).rows())
            while part := list(islice(rows, ROWS_TOGETHER)):
                columns = [[file["file"]] * len(part), [file["file_seq"]] * len(part), *zip(*part, strict=True), [fault] * len(part)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def decode_files(files: DataFrame) -> DataFrame:
    """Raw report rows of workbooks given as ``file``, ``file_seq`` and ``content``, and files that have none.

    Such a file has one row with ``falta``: 'ilegible' if it can't be read as a
    workbook to its end, 'vacio' if its first sheet has no data rows.  Files are
    dealt out first, since one task would otherwise decode all that a read put
    together; their sizes say little, as workbooks are compressed.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = files.select("file", F.col("file_seq").cast("long").alias("file_seq"), "content").repartition(tasks, "file")
    return dealt.mapInArrow(_decode, _DECODED)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """The raw report rows alone; files without any give none."""
    return decode_files(files).where("falta is null").drop("falta")


def workbook_faults(files: DataFrame) -> DataFrame:
    """The files that give no rows, and why: ``file``, ``falta``."""
    return decode_files(files).where("falta is not null").select("file", "falta")


def workbook_files(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Every workbook under ``folder`` as ``file``, ``file_seq`` and ``content``; ``file_seq`` follows the path order.

    Only the paths pass through the one ordered window, never the contents.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    order = files.select("path", F.row_number().over(Window.orderBy("path")).alias("file_seq"))
    return files.select("path", "content").join(order, "path").withColumnRenamed("path", "file")


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Raw report rows of every workbook under ``folder``."""
    return decode_workbooks(workbook_files(spark, folder, pattern))
