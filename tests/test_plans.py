"""The physical plans the operators produce: the properties that matter at scale."""

import os

from pyspark.sql import functions as F

from conftest import write_lines
from fixtures import BROKEN, READABLE, lines
from rowgate import read_source, route, validate_fields
from rowgate.jobs.common import PERSON_FIELDS

STANDARD = [{"field": "office", "validations": ["notEmpty"]}, {"field": "age", "validations": ["notNull"]}]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def people(spark, tmp):
    write_lines(os.path.join(tmp, "p", "a.json"), lines(READABLE))
    write_lines(os.path.join(tmp, "p", "b.json"), lines(BROKEN))
    return read_source(spark, {"name": "p", "format": "JSON", "paths": [os.path.join(tmp, "p")], "schema": PERSON_FIELDS})


def test_routing_is_one_narrow_stage(spark, tmp):
    for kind in ("ok", "ko"):
        text = plan(route(validate_fields(people(spark, tmp), STANDARD), kind))
        assert "Exchange" not in text and "Python" not in text and "Sort" not in text


def test_scan_reads_only_the_columns_used(spark, tmp):
    text = plan(validate_fields(people(spark, tmp), STANDARD).select("validation_errors"))
    assert "ReadSchema: struct<age:int,office:string>" in text


def test_partitioned_write_is_rebalanced(spark, tmp):
    from rowgate import write_sink

    df = spark.range(0, 4000, 1, 16).select(
        F.col("id"), F.when(F.col("id") % 2 == 0, "2026-01-01").otherwise("2026-01-02").alias("day"))
    path = os.path.join(tmp, "out")
    write_sink(df, {"input": "t", "type": "all", "paths": [path], "format": "parquet", "partitionBy": ["day"]})
    for day in ("day=2026-01-01", "day=2026-01-02"):
        parts = [f for f in os.listdir(os.path.join(path, day)) if f.endswith(".parquet")]
        assert len(parts) < 16
    assert spark.read.parquet(path).count() == 4000


def test_strict_json_parses_every_declared_field(spark, tmp):
    write_lines(os.path.join(tmp, "s", "a.json"), lines(READABLE))
    src = {"name": "s", "format": "JSON", "paths": [os.path.join(tmp, "s")], "schema": PERSON_FIELDS,
           "options": {"mode": "DROPMALFORMED"}}
    text = plan(read_source(spark, src).select("name"))
    assert "from_json" in text and "age" in text and "office" in text
