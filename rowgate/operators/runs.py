"""Unbroken runs: stretches of days without a delivery, and periods in which a value stays the same."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_days(rows: DataFrame, by: str, day: str, first: dt.date, last: dt.date) -> DataFrame:
    """Longest runs of calendar days from ``first`` to ``last`` on which a group has no row.

    Columns: ``by``, ``first_day``, ``last_day``, ``days``. A run ends where the next row's
    day begins, so only days with rows are sorted, not a calendar.
    """
    seen = rows.select(by, day).distinct()
    edges = seen.select(by).distinct().select(by, F.explode(F.array(F.date_sub(F.lit(first).cast("date"), 1), F.date_add(F.lit(last).cast("date"), 1))).alias(day))
    following = F.lead(day).over(Window.partitionBy(by).orderBy(day))
    runs = seen.unionByName(edges).select(by, F.date_add(day, 1).alias("first_day"), F.date_sub(following, 1).alias("last_day"))
    return runs.filter("first_day <= last_day").withColumn("days", (F.datediff("last_day", "first_day") + 1).cast("long"))


def value_periods(rows: DataFrame, by: str, day: str, value: str) -> DataFrame:
    """Periods in which ``value`` stays the same, from a row per group and day.

    Columns: ``by``, ``valid_from``, ``valid_to``, ``value``. A period lasts until the day before
    the next one, the last has no end; days without a row don't end it. NULL is a value
    equal to itself.
    """
    order = Window.partitionBy(by).orderBy(day)
    starts = rows.withColumn("starts", F.lag(F.lit(True)).over(order).isNull() | ~F.col(value).eqNullSafe(F.lag(value).over(order))).filter("starts")
    return starts.select(by, F.col(day).alias("valid_from"), F.date_sub(F.lead(day).over(order), 1).alias("valid_to"), value)
