"""Jobs over deliveries against plain versions, on tables with nulls, repeated rows and redelivered files."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest
from landed import plain, read_lines

from rowgate.jobs import loads


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def lines(tables):
    return read_lines(tables)


@pytest.fixture(scope="module")
def people(lines):
    return [x for x in lines if x.row]


def late(x):
    return x.arrived.date() > x.day


def bag(rows):
    return Counter(tuple(plain(v) for v in row) for row in rows)


def test_backfill_rebuilds_only_late_days(spark, tables, people, tmp):
    target = os.path.join(tmp, "people")

    def files():
        return {(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns for folder, _, names in os.walk(target) for f in names if f.endswith(".parquet")}

    loads.load_days_on_time(spark, tables, target)
    before = files()
    loads.rebuild_late_days(spark, tables, target)
    after = files()
    rebuilt = {(x.source, x.day) for x in people if late(x)}
    folders = {os.path.join(target, f"source_name={source}", f"ingest_date={day}") for source, day in rebuilt}
    assert {k: v for k, v in before.items() if k[0] not in folders} == {k: v for k, v in after.items() if k[0] not in folders}
    assert not {k for k in before if k[0] in folders} & set(after) and folders <= {folder for folder, _ in after}


def test_backfill_equals_one_load_of_all_files(spark, tables, people):
    rows = loads.backfill_late_days(spark, tables).collect()
    rebuilt = {(x.source, x.day) for x in people if late(x)}
    expected = [(x.source, x.day, *x.row[:3], (x.source, x.day) in rebuilt) for x in people if not x.errors]
    assert bag(tuple(x)[:6] for x in rows) == bag(expected)
    assert len({(x.rebuilt, x.dt) for x in rows}) == len({x.dt for x in rows}) == 2


def kind(value):
    if isinstance(value, bool) or value is None:
        return "null" if value is None else "boolean"
    return {int: "integer", float: "decimal", str: "text", list: "array", tuple: "object"}[type(value)]


def fits(value, ages, share):
    """Whether a quantile is one of the ages and at most a hundredth of them off."""
    n = len(ages)
    return value in ages and sum(x < value for x in ages) <= (share + 0.01) * n and sum(x <= value for x in ages) >= (share - 0.01) * n
