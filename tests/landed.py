"""Plain readers for landed files, to compare jobs with, and small landing tables made up for tests."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os
from dataclasses import dataclass

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc


@dataclass
class Line:
    file_id: int
    source: str
    day: dt.date
    arrived: dt.datetime
    number: int
    text: str
    #: The JSON object as pairs, None if the line holds none.
    pairs: list | None = None
    #: name, age, office and employee_code; None if the line gives no row.
    row: tuple | None = None

    @property
    def errors(self) -> list[str]:
        _, age, office, _ = self.row
        return ["notEmpty: office must not be empty"] * (office == "") + ["notNull: age must not be null"] * (age is None)


def _text(value):
    """Nested values count as equal, as only their own text tells how they were written."""
    if value is None or isinstance(value, (str, bool, int, float)):
        return value if isinstance(value, str) else None
    return "*"


def _json_row(line: Line) -> None:
    text = line.text.strip(" \t\r\n")
    if not text:
        return
    line.row = (None,) * 4
    try:
        pairs, _ = json.JSONDecoder(object_pairs_hook=lambda x: ("object", x)).raw_decode(text)
    except ValueError:
        return
    if isinstance(pairs, tuple):
        line.pairs = pairs[1]
        found = dict(line.pairs)
        age = found.get("age")
        whole = isinstance(age, int) and not isinstance(age, bool) and -(2**31) <= age < 2**31
        line.row = (_text(found.get("name")), age if whole else None, _text(found.get("office")), _text(found.get("employee_code")))


def _csv_row(line: Line, separator: str) -> None:
    text = line.text.rstrip("\r")
    if text:
        name, age, office = (x or None for x in (next(csv.reader([text], delimiter=separator)) + [""] * 3)[:3])
        whole = age is not None and age.removeprefix("-").isdigit() and -(2**31) <= int(age) < 2**31
        line.row = (name, int(age) if whole else None, office, None)


def read_lines(tables: str) -> list[Line]:
    """All lines of all files in order, each number once."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.sql(f"""
        SELECT DISTINCT ON (file_id, line_no) file_id, source_name, ingest_date, epoch_us(arrived_at), line_no, line, format, csv_sep, csv_header
        FROM '{tables}/landing_files.parquet' JOIN '{tables}/landing_lines.parquet' USING (file_id) ORDER BY file_id, line_no
    """).fetchall()
    out, headed = [], set()
    for file_id, source, day, arrived, number, text, kind, separator, header in rows:
        line = Line(file_id, source, day, dt.datetime.fromtimestamp(arrived / 1e6, UTC), number, text)
        if kind == "JSON":
            _json_row(line)
        elif header and file_id not in headed and text.rstrip("\r"):
            headed.add(file_id)
        else:
            _csv_row(line, separator)
        out.append(line)
    return out


def plain(value):
    """As the rows of ``read_lines`` show a nested value."""
    return "*" if isinstance(value, str) and value[:1] in ("{", "[") else value


def write_landing(folder: str, files: list[tuple[str, str, str, list[str]]]) -> str:
    """Tables of (source, ingest day, arrival, lines) for each file; ids count from 1."""
    os.makedirs(folder, exist_ok=True)
    heads, lines = [], []
    for n, (source, day, arrived, texts) in enumerate(files, 1):
        kind = "CSV" if source == "agency_people" else "JSON"
        heads.append({
            "file_id": n, "source_name": source, "file_name": f"landing/{source}/ingest_date={day}/f{n}.{kind.lower()}", "format": kind,
            "csv_sep": "," if kind == "CSV" else None, "csv_header": False if kind == "CSV" else None,
            "ingest_date": dt.date.fromisoformat(day), "arrived_at": dt.datetime.fromisoformat(arrived).replace(tzinfo=UTC),
        })
        lines += [{"file_id": n, "line_no": k, "line": text} for k, text in enumerate(texts, 1)]
    kinds = [("file_id", pa.int64()), ("source_name", pa.string()), ("file_name", pa.string()), ("format", pa.string()), ("csv_sep", pa.string()),
             ("csv_header", pa.bool_()), ("ingest_date", pa.date32()), ("arrived_at", pa.timestamp("us", "UTC"))]
    pq.write_table(pa.Table.from_pylist(heads, pa.schema(kinds)), os.path.join(folder, "landing_files.parquet"))
    kinds = [("file_id", pa.int64()), ("line_no", pa.int64()), ("line", pa.string())]
    pq.write_table(pa.Table.from_pylist(lines, pa.schema(kinds)), os.path.join(folder, "landing_lines.parquet"))
    return folder
