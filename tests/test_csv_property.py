"""CSV files read by layout agree with Python's csv module on awkward fields."""

import csv
import datetime as dt
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from rowgate.jobs.common import PERSON_SCHEMA
from rowgate.sources.landing import materialize_landing, read_csv_by_layout

FILES_SCHEMA = ("file_id long, source_name string, file_name string, format string, csv_sep string, "
                "csv_header boolean, ingest_date date, arrived_at timestamp")
# Made-up field text drawn from characters that stress quoting.
TEXT = st.text(alphabet=list("ab ,;|\"'#é東") , max_size=6)
AGE = st.one_of(st.integers(-2**31, 2**31 - 1).map(str), st.sampled_from(["", " 7", "3.5", "x", "99999999999"]))


def expected_row(fields):
    name, age, office = (fields + [None, None, None])[:3]
    name = None if name in ("", None) else name
    office = None if office in ("", None) else office
    value = None
    if age not in ("", None) and age.lstrip("-").isdigit() and age == age.strip():
        n = int(age)
        value = n if -2**31 <= n < 2**31 else None
    return (name, value, office)


@settings(max_examples=12, deadline=None)
@given(st.sampled_from([",", ";", "|"]), st.booleans(),
       st.lists(st.tuples(TEXT, AGE, TEXT), min_size=1, max_size=8))
def test_csv_layout_read_matches_python(spark, tmp_path_factory, sep, header, rows):
    root = str(tmp_path_factory.mktemp("csvprop"))
    lines = []
    if header:
        lines.append(sep.join(["name", "age", "office"]))
    for row in rows:
        buf = io.StringIO()
        csv.writer(buf, delimiter=sep, quotechar='"', doublequote=True, lineterminator="").writerow(row)
        lines.append(buf.getvalue())
    name = "landing/ag/ingest_date=2026-01-01/f.csv"
    files = spark.createDataFrame(
        [(1, "ag", name, "CSV", sep, header, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1))], FILES_SCHEMA)
    body = spark.createDataFrame([(1, i + 1, line) for i, line in enumerate(lines)], "file_id long, line_no long, line string")
    materialize_landing(spark, files, body, root)
    got = sorted((tuple(r) for r in read_csv_by_layout(spark, files, root, "ag", PERSON_SCHEMA).collect()), key=repr)
    parsed = [next(csv.reader([line], delimiter=sep, quotechar='"', doublequote=True))
              for line in lines[1 if header else 0:] if line.strip() != ""]
    assert got == sorted((expected_row(f) for f in parsed), key=repr)
