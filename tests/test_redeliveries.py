"""Files that arrive twice, late or while a load stops; all people and codes are made up for the tests."""

import os
from collections import Counter

import pytest
from landed import write_landing
from rowgate.jobs.common import PERSON_FIELDS, STANDARD_RULES
from rowgate.jobs.loads import ArrivalLoads
from rowgate.streaming.ingest_stream import start_ingest_stream
from rowgate.streaming.unique_lines import LINE_RECORD, start_unique_lines

MONDAY = ['{"name": "Ada Holm", "age": 40, "office": "Ghent", "employee_code": "c1"}', "", '{"name": "Bo Lind", "office": "Ghent"}']
FILES = [
    ("hq_people", "2026-10-05", "2026-10-05 08:00", MONDAY),
    ("branch_people", "2026-10-05", "2026-10-05 09:00", MONDAY),
    ("agency_people", "2026-10-06", "2026-10-06 08:00", ["Cy Moor,31,Riga", ",,"]),
    ("hq_people", "2026-10-06", "2026-10-07 07:00", ['{"name": "Di Ness", "age": 52, "office": "", "employee_code": "c2"}']),
    ("hq_people", "2026-10-05", "2026-10-07 08:00", MONDAY),
    ("hq_people", "2026-10-05", "2026-10-08 08:00", MONDAY[:1]),
    ("hq_people", "2026-10-07", "2026-10-08 09:00", []),
]
LEDGER = {
    (1, "hq_people", "2026-10-05", None, 1, 1), (2, "branch_people", "2026-10-05", None, 1, 1), (3, "agency_people", "2026-10-06", None, 1, 1),
    (4, "hq_people", "2026-10-07", None, 0, 1), (5, "hq_people", "2026-10-07", 1, 0, 0), (6, "hq_people", "2026-10-08", None, 1, 0),
    (7, "hq_people", "2026-10-08", None, 0, 0),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_landing(str(tmp_path_factory.mktemp("landing") / "tables"), FILES)


def listed(loads):
    return {(x.file_id, x.source_name, str(x.load_day), x.repeats, x.ok_rows, x.ko_rows) for x in loads.report().collect()}


@pytest.mark.parametrize("stops", [False, True])
def test_each_file_is_loaded_once(spark, tables, tmp, stops):
    loads = ArrivalLoads(spark, tables, os.path.join(tmp, "out"))
    if stops:
        first, second, *_ = loads.open_days()
        loads.load(first)
        ok, ko = loads.sinks(second)
        with pytest.raises(RuntimeError, match="Error processing sink"):
            loads.load(second, [ok, {**ko, "format": "no such format"}, ko])
        assert loads.open_days()[0] == second
    loads.load_open_days()
    assert listed(loads) == LEDGER and loads.open_days() == []
    loads.load_open_days()
    assert listed(loads) == LEDGER


def test_lines_pass_once_across_a_restart(spark, tmp):
    inbox, once, marks, ok, ko = (os.path.join(tmp, x) for x in ("inbox", "once", "marks", "ok", "ko"))
    source = {"name": "p", "format": "json", "schema": [*PERSON_FIELDS, {"field": "source_name", "type": "STRING"}, {"field": "ingest_date", "type": "DATE"}], "paths": [once]}
    for wave in (FILES[:2], FILES[3:]):
        rows = [(name, day, n, text, arrived) for name, day, arrived, texts in wave for n, text in enumerate(texts, 1)]
        table = spark.createDataFrame(rows, "source_name string, day string, line_no long, line string, at string")
        table.selectExpr("source_name", "date(day) AS ingest_date", "line_no", "line", "timestamp(at) AS arrived_at").write.mode("append").parquet(inbox)
        start_unique_lines(spark.readStream.schema(LINE_RECORD).parquet(inbox), once, os.path.join(marks, "a"), available_now=True).awaitTermination()
        start_ingest_stream(spark, source, STANDARD_RULES, [], ok, ko, os.path.join(marks, "b"), ok_format="parquet", ko_format="parquet",
                            available_now=True, with_source_name=False).awaitTermination()
    got = {kind: Counter((x.source_name, str(x.ingest_date), x.name) for x in spark.read.parquet(path).collect()) for kind, path in (("ok", ok), ("ko", ko))}
    assert got["ok"] == Counter([("hq_people", "2026-10-05", "Ada Holm"), ("branch_people", "2026-10-05", "Ada Holm")])
    assert got["ko"] == Counter([("hq_people", "2026-10-05", "Bo Lind"), ("branch_people", "2026-10-05", "Bo Lind"), ("hq_people", "2026-10-06", "Di Ness")])
