import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from rowgate import add_fields, route, validate_fields


def test_ok_ko_all(spark):
    df = spark.createDataFrame(
        [("a", "[]"), ("b", "[x]"), ("c", "[ ]"), ("d", None), ("e", "[]")], "k string, validation_errors string"
    )
    ok = route(df, "ok")
    assert ok.columns == ["k"]
    assert sorted(r.k for r in ok.collect()) == ["a", "e"]
    assert sorted(r.k for r in route(df, "ko").collect()) == ["b", "c"]
    assert route(df, "ko").columns == ["k", "validation_errors"]
    assert route(df, "all").count() == 5


def test_unvalidated_table(spark):
    df = spark.createDataFrame([(1,), (2,)], "id int")
    assert route(df, "ok").count() == 2
    ko = route(df, "ko")
    assert ko.count() == 0 and ko.schema == df.schema


def test_routed_ko_output_routes_again(spark):
    df = spark.createDataFrame([("", None)], "office string, age int")
    ko = route(validate_fields(df, [{"field": "age", "validations": ["notNull"]}]), "ko")
    assert route(ko, "ko").count() == 1 and route(ko, "ok").count() == 0


rows = st.lists(
    st.tuples(st.sampled_from([None, "", " ", "x", "é"]), st.one_of(st.none(), st.integers(-5, 5))), max_size=30
)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_ok_and_ko_partition_the_input(spark, data):
    df = spark.createDataFrame(data, "office string, age int")
    labelled = add_fields(
        validate_fields(df, [{"field": "office", "validations": ["notEmpty"]}, {"field": "age", "validations": ["notNull"]}]),
        [{"name": "dt", "function": "current_timestamp"}],
        dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc),
    )
    ok = [(r.office, r.age) for r in route(labelled, "ok").collect()]
    ko = [(r.office, r.age) for r in route(labelled, "ko").collect()]
    assert sorted(ok + ko, key=repr) == sorted(data, key=repr)
    assert all(o != "" and a is not None for o, a in ok)
