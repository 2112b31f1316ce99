"""Loads that keep a table up to date: late days rebuilt, new files taken once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.jobs.common import PERSON_COLUMNS, STANDARD_RULES, person_rows, run_dir, standard_steps, table, utc_day
from rowgate.operators.ledger import FileLedger, file_fingerprints, repeated_files
from rowgate.plans.flow import run_flow
from rowgate.sources.landing import ingest_day, landing_file_name
from rowgate.workspace import join

DAY_FOLDERS = ["source_name", "ingest_date"]


def write_accepted_days(people: DataFrame, target: str, mode: str) -> dt.datetime:
    """Write the accepted rows by source and day, stamped with one instant, which is returned."""
    sink = {"input": "people", "name": "ok", "type": "ok", "paths": [target], "format": "parquet", "saveMode": mode, "partitionBy": DAY_FOLDERS}
    doc = {"sources": [], "transformations": standard_steps("people"), "sinks": [sink]}
    return run_flow(people.sparkSession, doc, bound={"people": people}).run_ts


def load_days_on_time(spark: SparkSession, tables_dir: str, target: str) -> dt.datetime:
    """Write the table anew from all files that arrived on their own day."""
    late = late_files(spark, tables_dir).select("file_name")
    rows = person_rows(spark, tables_dir).withColumn("file_name", landing_file_name(F.col("file_path")))
    people = rows.join(late, "file_name", "left_anti").withColumn("ingest_date", ingest_day(F.col("file_path")))
    return write_accepted_days(people.select(*DAY_FOLDERS, *PERSON_COLUMNS), target, "OVERWRITE")


def rebuild_late_days(spark: SparkSession, tables_dir: str, target: str) -> dt.datetime:
    """Replace the folders that late files belong to, from all files of these days; no other day is read or written."""
    days = late_files(spark, tables_dir).select(*DAY_FOLDERS).distinct()
    files = table(spark, tables_dir, "landing_files").join(days, DAY_FOLDERS, "left_semi")
    people = person_rows(spark, tables_dir, files).withColumn("ingest_date", ingest_day(F.col("file_path")))
    return write_accepted_days(people.select(*DAY_FOLDERS, *PERSON_COLUMNS), target, "OVERWRITE_FOLDERS")


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that arrived after the UTC day they belong to."""
    return table(spark, tables_dir, "landing_files").filter(utc_day(F.col("arrived_at")) > F.col("ingest_date"))


def backfill_late_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A table by source and day, loaded from the files on time, then repaired where late ones came in."""
    target = join(run_dir(spark, "backfill"), "people")
    load_days_on_time(spark, tables_dir, target)
    second = rebuild_late_days(spark, tables_dir, target)
    rows = spark.read.schema("name string, age int, office string, dt timestamp, source_name string, ingest_date date").parquet(target)
    return rows.select(*DAY_FOLDERS, *PERSON_COLUMNS, (F.col("dt") == F.lit(second).cast("timestamp")).alias("rebuilt"), "dt")


LEDGER = "file_id long, source_name string, arrived_at timestamp, lines long, print string, repeats long"


class ArrivalLoads:
    """Nightly loads of newly arrived files into an ok and a ko target under ``out``.

    Each load writes its own ``load_day`` folder of both targets and then lists its
    files in the ledger. A load that stopped is run again as a whole and replaces
    what it had written, so no row is lost or doubled.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, out: str):
        self.spark, self.tables_dir, self.out = spark, tables_dir, out
        self.ledger = FileLedger(spark, join(out, "ledger"), LEDGER)
        prints = file_fingerprints(table(spark, tables_dir, "landing_lines"))
        files = table(spark, tables_dir, "landing_files").join(prints, "file_id", "left").fillna({"lines": 0, "print": ""})
        where = join(out, "arrivals")
        files.withColumn("load_day", utc_day(F.col("arrived_at"))).write.mode("overwrite").parquet(where)
        self.files = spark.read.parquet(where)

    def open_days(self) -> list[dt.date]:
        """Days with files that aren't in the ledger."""
        return [row.load_day for row in self.ledger.new_files(self.files).select("load_day").distinct().orderBy("load_day").collect()]

    def sinks(self, day: dt.date) -> list[dict]:
        return [{"input": "people", "name": kind, "type": kind, "paths": [join(self.out, kind, f"load_day={day}")], "format": "parquet"} for kind in ("ok", "ko")]

    def load(self, day: dt.date, sinks: list[dict] | None = None) -> None:
        """Take all files that arrived by the end of ``day`` and aren't in the ledger; of redelivered ones only the entry."""
        new = repeated_files(self.ledger.new_files(self.files.filter(F.col("load_day") <= day)), self.ledger.entries())
        new = self.spark.createDataFrame(new.toArrow())  # a row per file of the day; their names are needed here to read them
        fresh = new.filter("repeats is null")
        rows = person_rows(self.spark, self.tables_dir, fresh, whole_folders=False).withColumn("file_name", landing_file_name(F.col("file_path")))
        people = rows.join(fresh.select("file_name", "file_id"), "file_name").select("file_id", *PERSON_COLUMNS)
        steps = [{"type": "validate_fields", "input": "people", "params": {"validations": STANDARD_RULES}}]
        run_flow(self.spark, {"sources": [], "transformations": steps, "sinks": sinks or self.sinks(day)}, bound={"people": people})
        self.ledger.add(day.isoformat(), new)

    def load_open_days(self) -> None:
        for day in self.open_days():
            self.load(day)

    def report(self) -> DataFrame:
        """One row per listed file, with its rows in both targets."""
        counts = [self.spark.read.schema("file_id long").parquet(join(self.out, kind)).groupBy("file_id").agg(F.count("*").alias(f"{kind}_rows")) for kind in ("ok", "ko")]
        files = self.ledger.entries().join(counts[0], "file_id", "left").join(counts[1], "file_id", "left").fillna(0, ["ok_rows", "ko_rows"])
        return files.select("file_id", "source_name", F.to_date("load").alias("load_day"), "repeats", "ok_rows", "ko_rows")


__all__ = ["ArrivalLoads", "backfill_late_days", "load_days_on_time", "rebuild_late_days"]
