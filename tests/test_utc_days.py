import datetime as dt
import os

UTC = dt.timezone.utc


def test_arrival_day_helper_is_zone_independent(spark):
    from pyspark.sql import functions as F

    from rowgate.jobs.common import utc_day

    df = spark.createDataFrame([(dt.datetime(2026, 12, 31, 23, 30, tzinfo=UTC),),
                                (dt.datetime(2027, 1, 1, 0, 30, tzinfo=UTC),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Pacific/Kiritimati", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            days = [r.d for r in df.select(utc_day(F.col("t")).alias("d")).orderBy("d").collect()]
            assert days == [dt.date(2026, 12, 31), dt.date(2027, 1, 1)], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
