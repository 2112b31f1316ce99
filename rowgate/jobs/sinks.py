"""Sink and routing jobs: write tables in each format and save mode, read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.errors import ERROR_PROCESSING_SINK
from rowgate.jobs.common import run_dir, table
from rowgate.operators.route import route
from rowgate.operators.sink import write_sink
from rowgate.operators.validate import ERROR_COLUMN
from rowgate.sources.schema import schema_from_fields
from rowgate.workspace import join

ARCHIVE_COLUMNS = ["name", "age", "office", ERROR_COLUMN, "dt"]
ARCHIVE_SCHEMA = schema_from_fields([
    {"field": "name", "type": "STRING"}, {"field": "age", "type": "INT"},
    {"field": "office", "type": "STRING"}, {"field": ERROR_COLUMN, "type": "STRING"},
    {"field": "dt", "type": "TIMESTAMP"},
])


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "ko_archive").select(*ARCHIVE_COLUMNS)


def _slices(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Slice A: archive rows with a NULL age; slice B: the rest."""
    archive = _archive(spark, tables_dir)
    return archive.filter(F.col("age").isNull()), archive.filter(F.col("age").isNotNull())


def _sink(path: str, mode: str | None = None, fmt: str | None = "parquet", kind: str = "all") -> dict:
    sink = {"input": "t", "name": "target", "type": kind, "paths": [path]}
    if fmt is not None:
        sink["format"] = fmt
    if mode is not None:
        sink["saveMode"] = mode
    return sink


def route_ok(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows labelled exactly ``[]``, without the error column."""
    return route(_archive(spark, tables_dir), "ok")


def route_ko(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows with any other non-NULL label, error column kept."""
    return route(_archive(spark, tables_dir), "ko")


def route_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive row with every column."""
    return route(_archive(spark, tables_dir), "all")


def route_unvalidated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export was never validated: ok takes every row, ko none; both targets are written."""
    profiles = table(spark, tables_dir, "person_profiles")
    out = run_dir(spark, "route-unvalidated")
    for kind in ("ok", "ko"):
        write_sink(profiles, _sink(join(out, kind), fmt="parquet", kind=kind))
    ok = route(profiles, "ok").select("person_id", F.lit("ok").alias("sink"))
    ko = route(profiles, "ko").select("person_id", F.lit("ko").alias("sink"))
    return ok.unionByName(ko)


def sink_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive written as CSV with a header and read back, with the CSV defaults' losses."""
    path = join(run_dir(spark, "sink-csv"), "target")
    write_sink(_archive(spark, tables_dir), _sink(path, fmt="Csv"))
    return spark.read.schema(ARCHIVE_SCHEMA).option("header", "true").csv(path)


def sink_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive written by a sink with no format (JSON Lines) and read back."""
    path = join(run_dir(spark, "sink-json"), "target")
    write_sink(_archive(spark, tables_dir), _sink(path, fmt=None))
    return spark.read.schema(ARCHIVE_SCHEMA).json(path)


def _profiles_roundtrip(spark: SparkSession, tables_dir: str, fmt: str) -> DataFrame:
    path = join(run_dir(spark, f"sink-{fmt}"), "target")
    write_sink(table(spark, tables_dir, "person_profiles"), _sink(path, fmt=fmt))
    return spark.read.format(fmt).load(path)


def sink_parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personnel export written as Parquet and read back unchanged."""
    return _profiles_roundtrip(spark, tables_dir, "parquet")


def sink_orc_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personnel export written as ORC, a pass-through format, and read back unchanged."""
    return _profiles_roundtrip(spark, tables_dir, "orc")


def sink_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slice A, then slice B in overwrite mode: the target holds B."""
    a, b = _slices(spark, tables_dir)
    path = join(run_dir(spark, "sink-overwrite"), "target")
    write_sink(a, _sink(path))
    write_sink(b, _sink(path, mode="Overwrite"))
    return spark.read.parquet(path).select(*ARCHIVE_COLUMNS)


def sink_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A, then B twice, in append mode: the target holds A + B + B."""
    a, b = _slices(spark, tables_dir)
    path = join(run_dir(spark, "sink-append"), "target")
    for part in (a, b, b):
        write_sink(part, _sink(path, mode="Append"))
    return spark.read.parquet(path).select(*ARCHIVE_COLUMNS)


def sink_ignore_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A, then B in ignore mode: the second write succeeds and the target still holds A."""
    a, b = _slices(spark, tables_dir)
    path = join(run_dir(spark, "sink-ignore"), "target")
    write_sink(a, _sink(path))
    write_sink(b, _sink(path, mode="ignore"))
    return spark.read.parquet(path).select(*ARCHIVE_COLUMNS)


def sink_error_if_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A, then B in error mode: the second write is refused and the target still holds A."""
    a, b = _slices(spark, tables_dir)
    path = join(run_dir(spark, "sink-error"), "target")
    write_sink(a, _sink(path))
    try:
        write_sink(b, _sink(path, mode="errorifexists"))
    except RuntimeError as e:
        if ERROR_PROCESSING_SINK not in str(e):
            raise
    else:
        raise RuntimeError("a write in error mode replaced an existing target")
    return spark.read.parquet(path).select(*ARCHIVE_COLUMNS)


def sink_multi_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sink with two paths writes a full copy to each; both read back and tagged."""
    out = run_dir(spark, "sink-multi-path")
    sink = _sink(join(out, "first"))
    sink["paths"].append(join(out, "second"))
    write_sink(_archive(spark, tables_dir), sink)
    parts = [
        spark.read.parquet(join(out, t)).select(F.lit(t).alias("target"), *ARCHIVE_COLUMNS)
        for t in ("first", "second")
    ]
    return parts[0].unionByName(parts[1])



# Expected rows as SQL (DuckDB dialect) over the stored tables, registered as views
# under their own names: the rows the jobs above return, for tests to compare.

ROUTE_OK_SQL = """
SELECT name, age, office, dt FROM ko_archive WHERE validation_errors = '[]'
"""


ROUTE_KO_SQL = """
SELECT name, age, office, validation_errors, dt FROM ko_archive
WHERE validation_errors IS NOT NULL AND validation_errors <> '[]'
"""


ROUTE_ALL_SQL = """
SELECT name, age, office, validation_errors, dt FROM ko_archive
"""


ROUTE_UNVALIDATED_SQL = """
SELECT person_id, 'ok' AS sink FROM person_profiles
"""


PROFILES_SQL = """
SELECT * FROM person_profiles
"""


SINK_OVERWRITE_SQL = """
SELECT name, age, office, validation_errors, dt FROM ko_archive WHERE age IS NOT NULL
"""


SINK_APPEND_SQL = """
SELECT name, age, office, validation_errors, dt FROM ko_archive
UNION ALL
SELECT name, age, office, validation_errors, dt FROM ko_archive WHERE age IS NOT NULL
"""


SINK_KEEPS_FIRST_SQL = """
SELECT name, age, office, validation_errors, dt FROM ko_archive WHERE age IS NULL
"""


SINK_MULTI_PATH_SQL = """
SELECT 'first' AS target, name, age, office, validation_errors, dt FROM ko_archive
UNION ALL
SELECT 'second' AS target, name, age, office, validation_errors, dt FROM ko_archive
"""


SINK_JSON_ROUNDTRIP_SQL = """
SELECT name, age, office, validation_errors, date_trunc('millisecond', dt) AS dt FROM ko_archive
"""


SINK_CSV_ROUNDTRIP_SQL = """
SELECT nullif(trim(name, ' ' || chr(9)), '') AS name, age,
    nullif(trim(office, ' ' || chr(9)), '') AS office,
    nullif(trim(validation_errors, ' ' || chr(9)), '') AS validation_errors,
    date_trunc('millisecond', dt) AS dt
FROM ko_archive
"""

__all__ = [
    "route_all",
    "route_ko",
    "route_ok",
    "route_unvalidated",
    "sink_append",
    "sink_csv_roundtrip",
    "sink_error_if_exists",
    "sink_ignore_existing",
    "sink_json_roundtrip",
    "sink_multi_path",
    "sink_orc_roundtrip",
    "sink_overwrite",
    "sink_parquet_roundtrip",
]
