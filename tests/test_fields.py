import datetime as dt

import pytest

from rowgate import add_fields


def test_stamp_added_last_and_constant(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    when = dt.datetime(2026, 7, 1, 12, 0, 0, 250000, tzinfo=dt.timezone.utc)
    out = add_fields(df, [{"name": "dt", "function": "current_timestamp"}], when)
    assert out.columns == ["id", "v", "dt"]
    assert {r.dt for r in out.collect()} == {when.replace(tzinfo=None)}


def test_live_clock_is_one_instant_between_start_and_end(spark):
    df = spark.range(1000)
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamps = {r.dt for r in add_fields(df, [{"name": "dt", "function": "current_timestamp"}]).select("dt").distinct().collect()}
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert len(stamps) == 1 and start - dt.timedelta(seconds=1) <= stamps.pop() <= end


def test_existing_name_replaced_in_place(spark):
    df = spark.createDataFrame([(1, dt.datetime(2000, 1, 1), "x")], "id int, updated_at timestamp, v string")
    out = add_fields(df, [{"name": "updated_at", "function": "current_timestamp"}])
    assert out.columns == ["id", "updated_at", "v"]
    assert out.collect()[0].updated_at.year >= 2026


def test_unknown_function(spark):
    df = spark.createDataFrame([(1,)], "id int")
    with pytest.raises(ValueError, match="Unknown function"):
        add_fields(df, [{"name": "dt", "function": "now"}])
    with pytest.raises(ValueError, match="Unknown function"):
        add_fields(df, [{"name": "dt", "function": "Current_Timestamp"}])
