import os

import pytest

from conftest import write_lines
from fixtures import BROKEN, NOTHING, READABLE, TABLE, TRUNCATED, expected, inbox, lines
from rowgate import read_source, read_sources
from rowgate.jobs.common import PERSON_FIELDS


def json_source(paths, **kw):
    return {"name": "p", "format": "JSON", "paths": paths, "schema": PERSON_FIELDS, **kw}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_declared_schema_names_and_types(spark, tmp):
    df = read_source(spark, json_source([inbox(tmp)]))
    assert df.schema.simpleString() == "struct<name:string,age:int,office:string>"


def test_json_lines_blank_lines_and_missing_keys(spark, tmp):
    path = write_lines(os.path.join(tmp, "a.json"), lines(READABLE))
    assert sorted(rows(read_source(spark, json_source([path]))), key=repr) == expected(READABLE)


def test_malformed_lines_become_all_null_rows(spark, tmp):
    path = write_lines(os.path.join(tmp, "c.json"), lines(BROKEN))
    assert sorted(rows(read_source(spark, json_source([path]))), key=repr) == expected(BROKEN)


def test_odd_json_values(spark, tmp):
    # Made-up lines covering the parser's edge cases.
    lines = [
        '{"Name":"upper","age":1,"office":"x"}',
        '{"name":"obj","age":2,"office":{"site": "R",  "desk":3}}',
        '{"name":"tail","age":3,"office":"x"} trailing',
        '{"name":"big","age":99999999999,"office":"x"}',
        '{"name":"frac","age":36.5,"office":"x"}',
        '{"name":"esc\\u00e9","age":4,"office":null}',
        '{"name":"cr","age":5,"office":"y"}\r',
        "42",
    ]
    got = rows(read_source(spark, json_source([write_lines(os.path.join(tmp, "o.json"), lines)])))
    assert (None, 1, "x") in got
    assert ("obj", 2, '{"site": "R",  "desk":3}') in got
    assert ("tail", 3, "x") in got and ("big", None, "x") in got and ("frac", None, "x") in got
    assert ("escé", 4, None) in got and ("cr", 5, "y") in got and (None, None, None) in got


def test_drop_malformed_does_not_depend_on_columns_read(spark, tmp):
    path = write_lines(os.path.join(tmp, "t.json"), TRUNCATED)
    df = read_source(spark, json_source([path], options={"mode": "DROPMALFORMED"}))
    assert rows(df) == [("Sam Tor", 40, "North")]
    assert df.select("name").count() == 1
    assert df.select("office").collect() == [("North",)]


def test_truncated_lines_route_to_ko(spark, tmp):
    from rowgate import route, validate_fields
    path = write_lines(os.path.join(tmp, "t.json"), TRUNCATED)
    labelled = validate_fields(read_source(spark, json_source([path])),
                               [{"field": "office", "validations": ["notEmpty"]}, {"field": "age", "validations": ["notNull"]}])
    assert route(labelled, "ok").count() == 1 and route(labelled, "ko").count() == 3


def test_csv_header_and_inference(spark, tmp):
    path = write_lines(os.path.join(tmp, "h.csv"), TABLE)
    src = {"name": "c", "format": "CSV", "paths": [path], "options": {"header": True, "inferSchema": True, "sep": "|"}}
    df = read_source(spark, src)
    assert df.schema.simpleString() == "struct<name:string,age:int,office:string>"
    assert rows(df.filter("age > 40")) == [("Cato Wik", 44, "Bern"), ("Emil Roos", 71, "Pau")]


def test_multi_path_keeps_duplicates(spark, tmp):
    a = write_lines(os.path.join(tmp, "a.json"), lines(READABLE))
    b = write_lines(os.path.join(tmp, "b.json"), lines(BROKEN))
    df = read_source(spark, json_source([a, b, a]))
    assert sorted(rows(df), key=repr) == expected(READABLE, BROKEN, READABLE)


def test_directory_reads_every_file_as_the_format(spark, tmp):
    df = read_source(spark, json_source([inbox(tmp)]))
    assert sorted(rows(df), key=repr) == expected(READABLE, BROKEN)


def test_fail_fast_reads_every_declared_field(spark, tmp):
    path = write_lines(os.path.join(tmp, "t.json"), ['{"name":"a","age":"x","office":"o"}'])
    df = read_source(spark, json_source([path], options={"mode": "FAILFAST"}))
    with pytest.raises(Exception):
        df.select("name").collect()
    ok = write_lines(os.path.join(tmp, "ok.json"), [BROKEN[0][0], "", READABLE[0][0]])
    assert read_source(spark, json_source([ok], options={"mode": "FAILFAST"})).count() == 2


def test_partition_discovery(spark, tmp):
    write_lines(os.path.join(tmp, "p", "day=2026-01-02", "a.json"), lines(READABLE[:1]))
    df = read_source(spark, json_source([os.path.join(tmp, "p")]))
    assert df.columns == ["name", "age", "office", "day"]
    assert {r.day.isoformat() for r in df.collect()} == {"2026-01-02"}


def test_text_and_parquet_pass_through(spark, tmp):
    path = write_lines(os.path.join(tmp, "t.json"), lines(READABLE))
    assert read_source(spark, {"name": "t", "format": "text", "paths": path}).count() == len(READABLE)
    out = os.path.join(tmp, "pq")
    spark.createDataFrame([(1, "a")], "id int, v string").write.parquet(out)
    assert read_source(spark, {"name": "q", "format": "PARQUET", "paths": [out]}).count() == 1


@pytest.mark.parametrize("source", [
    {"name": "p", "format": "JSON", "paths": ["/nonexistent/rowgate/path"]},
    {"name": "p", "format": "JSON", "paths": ["/tmp"], "schema": [{"field": "a"}]},
    {"name": "p", "format": "JSON", "paths": ["/tmp"], "schema": [{"field": "a", "type": "VARCHAR"}]},
    {"name": "p", "paths": ["/tmp"]},
    {"name": "p", "format": "no_such_format", "paths": ["/tmp"]},
])
def test_read_errors(spark, source):
    with pytest.raises(RuntimeError, match="Error reading sources"):
        read_source(spark, source)


def test_repeated_source_name_refused(spark, tmp):
    path = write_lines(os.path.join(tmp, "a.json"), lines(READABLE[:1]))
    with pytest.raises(RuntimeError, match="Error reading sources"):
        read_sources(spark, [json_source([path]), json_source([path])])
    tables = read_sources(spark, [json_source([path]), {**json_source([path]), "name": "q"}])
    assert set(tables) == {"p", "q"}


def test_declared_types_from_json(spark, tmp):
    path = write_lines(os.path.join(tmp, "typed.json"), [
        '{"l":5000000000,"s":"x","i":7,"sh":-3,"b":4,"d":1.5,"f":2.5,"bo":true,"bi":"YWI=",'
        '"da":"2026-01-02","ts":"2026-01-02T03:04:05.123456Z"}',
        "{}",
    ])
    names = [("l", "LONG"), ("s", "string"), ("i", "Int"), ("sh", "SHORT"), ("b", "BYTE"), ("d", "DOUBLE"),
             ("f", "FLOAT"), ("bo", "BOOLEAN"), ("bi", "BINARY"), ("da", "DATE"), ("ts", "TIMESTAMP")]
    src = {"name": "t", "format": "json", "paths": [path], "schema": [{"field": f, "type": t} for f, t in names],
           "options": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}}
    got = read_source(spark, src).collect()
    first = got[0]
    assert first.l == 5000000000 and first.sh == -3 and first.bi == bytearray(b"ab")
    assert first.ts.microsecond == 123456
    assert all(v is None for v in got[1])


def test_inferred_json_keeps_keys_that_differ_only_in_case(spark, tmp):
    # Made-up lines whose keys differ only in case.
    path = write_lines(os.path.join(tmp, "k.json"), ['{"name":"a","age":1}', '{"Name":"B","age":2}'])
    df = read_source(spark, {"name": "k", "format": "json", "paths": [path]})
    assert sorted(df.columns) == ["Name", "age", "name"]
    assert sorted(map(tuple, df.select("name", "Name").collect()), key=repr) == sorted([("a", None), (None, "B")], key=repr)


def test_inferred_json_without_collisions_stays_in_the_session(spark, tmp):
    path = write_lines(os.path.join(tmp, "c.json"), lines(READABLE[:1]))
    df = read_source(spark, {"name": "c", "format": "json", "paths": [path], "schema": []})
    assert df.sparkSession is spark
    assert df.schema.simpleString() == "struct<age:bigint,name:string,office:string>"


def test_declared_corrupt_record_column_keeps_the_raw_line(spark, tmp):
    path = write_lines(os.path.join(tmp, "c.json"), lines(BROKEN))
    fields = PERSON_FIELDS + [{"field": "_corrupt_record", "type": "STRING"}]
    df = read_source(spark, {"name": "c", "format": "JSON", "paths": [path], "schema": fields})
    bad = sorted(r._corrupt_record for r in df.collect() if r._corrupt_record is not None)
    assert bad == sorted(line for line, row in BROKEN if row == NOTHING)
