import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowgate import validate_fields

STANDARD = [{"field": "office", "validations": ["notEmpty"]}, {"field": "age", "validations": ["notNull"]}]


def labels(df, rules, key="id"):
    return {r[key]: r["validation_errors"] for r in validate_fields(df, rules).collect()}


VALUES = {"empty": "", "missing": None, "filled": "x"}
BREAKS = {("notEmpty", "empty"): "notEmpty: code must not be empty", ("notNull", "missing"): "notNull: code must not be null"}


@pytest.mark.parametrize("rules", [["notEmpty"], ["notNull"], ["notEmpty", "notNull"], ["notNull", "notEmpty"], []])
def test_each_rule_on_each_class_of_value(spark, rules):
    df = spark.createDataFrame(list(VALUES.items()), "id string, code string")
    broken = {kind: [BREAKS[rule, kind] for rule in rules if (rule, kind) in BREAKS] for kind in VALUES}
    assert labels(df, [{"field": "code", "validations": rules}]) == {kind: f"[{', '.join(x)}]" for kind, x in broken.items()}


def test_errors_of_several_fields_keep_the_order_of_the_rules(spark):
    df = spark.sql("SELECT 1 AS id, '' AS z, CAST(NULL AS DATE) AS a")
    rules = [{"field": "z", "validations": ["notEmpty"]}, {"field": "a", "validations": ["notNull"]}]
    texts = "notEmpty: z must not be empty", "notNull: a must not be null"
    assert labels(df, rules) == {1: f"[{', '.join(texts)}]"}
    assert labels(df, rules[::-1]) == {1: f"[{', '.join(texts[::-1])}]"}


def test_null_and_whitespace_pass_not_empty(spark):
    df = spark.createDataFrame(
        [(1, None, 1), (2, " ", 1), (3, "", 1), (4, "\t", 1), (5, " x ", 1)], "id int, office string, age int"
    )
    got = labels(df, STANDARD)
    assert got[1] == got[2] == got[4] == got[5] == "[]"
    assert got[3] == "[notEmpty: office must not be empty]"


def test_not_null_passes_empty_zero_nan_and_empty_values(spark):
    df = spark.createDataFrame(
        [(1, "", 0, float("nan"), bytearray(b""), [])], "id int, s string, n int, d double, b binary, l array<string>"
    )
    rules = [{"field": c, "validations": ["notNull"]} for c in ["s", "n", "d", "b", "l"]]
    assert labels(df, rules) == {1: "[]"}


def test_empty_binary_is_empty(spark):
    df = spark.createDataFrame([(1, bytearray(b"")), (2, bytearray(b"\x00")), (3, None)], "id int, b binary")
    assert labels(df, [{"field": "b", "validations": ["notEmpty"]}]) == {
        1: "[notEmpty: b must not be empty]", 2: "[]", 3: "[]"
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_typed_columns_never_empty_under_any_ansi_setting(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.sql(
            "SELECT 1 AS id, 5 AS n, CAST(2 AS SMALLINT) AS s, CAST(1 AS TINYINT) AS t, 1.5D AS d, "
            "CAST(1.5 AS FLOAT) AS f, true AS b, DATE'2020-01-01' AS day, TIMESTAMP'2020-01-01 00:00:00' AS ts, "
            "CAST(NULL AS INT) AS nothing, '' AS name"
        )
        rules = [{"field": c, "validations": ["notEmpty"]} for c in
                 ["n", "s", "t", "d", "f", "b", "day", "ts", "nothing", "name"]]
        assert labels(df, rules) == {1: "[notEmpty: name must not be empty]"}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("column", ["addr", "tags", "m"])
def test_not_empty_refused_on_nested_types(spark, column):
    df = spark.sql("SELECT 1 AS id, named_struct('city', 'x') AS addr, array('a') AS tags, map('k', 1) AS m")
    with pytest.raises(RuntimeError, match="Error during validation"):
        validate_fields(df, [{"field": column, "validations": ["notEmpty"]}])


def test_nested_field_by_dotted_name(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, named_struct('city', 'a')), (2, named_struct('city', '')), "
        "(3, named_struct('city', CAST(NULL AS STRING))), (4, CAST(NULL AS STRUCT<city: STRING>)) AS t(id, address)"
    )
    rules = [{"field": "address.city", "validations": ["notEmpty", "notNull"]}]
    assert labels(df, rules) == {
        1: "[]",
        2: "[notEmpty: address.city must not be empty]",
        3: "[notNull: address.city must not be null]",
        4: "[notNull: address.city must not be null]",
    }


def test_repeated_rules_report_once_at_first_place(spark):
    df = spark.createDataFrame([(1, "", None), (2, "", 3), (3, "x", None)], "id int, office string, age int")
    repeated = [
        {"field": "office", "validations": ["notEmpty", "notEmpty"]},
        {"field": "age", "validations": ["notNull"]},
        {"field": "office", "validations": ["notEmpty"]},
        {"field": "age", "validations": ["notNull", "notNull"]},
    ]
    assert labels(df, repeated) == labels(df, STANDARD)


def test_messages_follow_field_then_rule_order(spark):
    df = spark.createDataFrame([(1, None, "")], "id int, a string, b string")
    rules = [{"field": "b", "validations": ["notEmpty", "notNull"]}, {"field": "a", "validations": ["notNull"]}]
    assert labels(df, rules) == {1: "[notEmpty: b must not be empty, notNull: a must not be null]"}


def test_second_validation_replaces_first_in_place(spark):
    df = spark.createDataFrame([(1, "", None, "[old]", 7)], "id int, office string, age int, validation_errors string, z int")
    once = validate_fields(df, [{"field": "office", "validations": ["notEmpty"]}])
    twice = validate_fields(once, [{"field": "age", "validations": ["notNull"]}])
    assert twice.columns == ["id", "office", "age", "validation_errors", "z"]
    assert twice.collect()[0]["validation_errors"] == "[notNull: age must not be null]"


def test_unknown_rule_and_missing_field(spark):
    df = spark.createDataFrame([(1, "x")], "id int, office string")
    with pytest.raises(RuntimeError, match="Unknown validation rule"):
        validate_fields(df, [{"field": "office", "validations": ["notempty"]}])
    with pytest.raises(RuntimeError, match="Error during validation"):
        validate_fields(df, [{"field": "nope", "validations": ["notNull"]}])


def test_validation_is_one_codegen_projection(spark):
    df = spark.range(10).select(F.col("id"), F.lit("").alias("office"), F.lit(None).cast("int").alias("age"))
    plan = validate_fields(df, STANDARD)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["office", "age", "name"]),
                          st.lists(st.sampled_from(["notEmpty", "notNull"]), max_size=3)), max_size=6))
def test_repeating_rules_changes_nothing(spark, entries):
    df = spark.createDataFrame([(1, "", None, "n"), (2, "x", 3, ""), (3, None, None, None)],
                               "id int, office string, age int, name string")
    rules = [{"field": f, "validations": r} for f, r in entries]
    once = []
    for f, r in entries:
        for name in r:
            if (f, name) not in once:
                once.append((f, name))
    deduped = [{"field": f, "validations": [name]} for f, name in once]
    assert labels(df, rules + rules) == labels(df, deduped) == labels(df, rules)
