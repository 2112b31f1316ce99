"""Inputs and rows that must survive: sources under a target, malformed lines under filters, all paths of a stream."""

import os

import pytest
from conftest import write_lines

from rowgate.jobs.common import PERSON_FIELDS
from rowgate.plans.flow import run_flow
from rowgate.sources.reader import read_source
from rowgate.streaming.ingest_stream import start_ingest_stream

GOOD = '{"name": "Mara", "age": 41, "office": "Turin"}'
#: Cut off on purpose, after a good age.
CUT_OFF = '{"name": "Ode", "age": 17, "off'


def people(*paths):
    return {"name": "people", "format": "json", "schema": PERSON_FIELDS, "paths": list(paths)}


def test_a_target_above_its_source_is_refused_and_the_source_stays(spark, tmp):
    file = write_lines(os.path.join(tmp, "z", "in", "a.json"), [GOOD])
    sink = {"name": "out", "input": "people", "type": "all", "paths": [os.path.join(tmp, "z")], "format": "JSON", "saveMode": "OVERWRITE"}
    with pytest.raises(RuntimeError, match="Error processing sink"):
        run_flow(spark, {"sources": [people(os.path.join(tmp, "z", "in"))], "transformations": [], "sinks": [sink]})
    assert os.path.exists(file)


def test_a_filter_keeps_malformed_lines(spark, tmp):
    write_lines(os.path.join(tmp, "in", "a.json"), [GOOD, CUT_OFF, '{"name": "Ib", "office": "Turin"}'])
    rows = read_source(spark, people(os.path.join(tmp, "in")))
    assert rows.filter("office IS NULL").count() == 1
    assert rows.filter("age IS NULL").count() + rows.filter("age IS NOT NULL").count() == 3


@pytest.mark.parametrize("other_key", ["Name", "nickname"])
def test_a_filter_keeps_malformed_lines_of_inferred_sources(spark, tmp, other_key):
    spark.conf.set("spark.sql.json.filterPushdown.enabled", "true")
    write_lines(os.path.join(tmp, "in", "a.json"), [GOOD, CUT_OFF, GOOD.replace("name", other_key), '{"name": "Ib"}'])
    rows = read_source(spark, {"name": "people", "format": "json", "paths": [os.path.join(tmp, "in")]})
    assert rows.filter("age IS NULL").count() == 2 and rows.filter("age IS NOT NULL").count() == 2


def test_inferred_sources_keep_the_callers_time_zone(spark, tmp):
    write_lines(os.path.join(tmp, "in", "a.json"), ['{"name": 1, "Name": 2, "at": "2026-01-01 00:00:00"}'])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        source = {"name": "p", "format": "json", "paths": [os.path.join(tmp, "in")], "options": {"inferTimestamp": True, "timestampFormat": "yyyy-MM-dd HH:mm:ss"}}
        assert read_source(spark, source).selectExpr("unix_seconds(at) AS s").first().s == 1767225600 - 9 * 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_stream_reads_all_its_paths_once(spark, tmp):
    ok, ko, marks = (os.path.join(tmp, x) for x in ("ok", "ko", "marks"))
    folders = {x: os.path.join(tmp, "landing", x) for x in ("north", "south")}

    def run():
        start_ingest_stream(spark, people(*(os.path.join(x, "*") for x in folders.values())), [], [], ok, ko, marks,
                            ok_format="parquet", ko_format="parquet", available_now=True).awaitTermination()

    for name, source, day in (("Mara", "north", 1), ("Lio", "south", 1), ("Uta", "south", 2)):
        write_lines(os.path.join(folders[source], f"ingest_date=2026-01-0{day}", "a.json"), [GOOD.replace("Mara", name)])
        if name != "Mara":
            run()
    assert sorted((x.name, x.source_name) for x in spark.read.parquet(ok).collect()) == [("Lio", "south"), ("Mara", "north"), ("Uta", "south")]
