"""Shared pieces of the ready-made jobs: tables, the laid-out landing zone, standard documents."""

from __future__ import annotations

import threading

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.operators.validate import ERROR_COLUMN
from rowgate.sources.landing import folders_of, landing_source, materialize_landing, only_files, read_csv_by_layout, source_folder
from rowgate.sources.reader import read_source
from rowgate.sources.schema import schema_from_fields
from rowgate.workspace import join, new_run_dir, path_exists

# The person record every landing source declares.
PERSON_FIELDS = [
    {"field": "name", "type": "STRING"},
    {"field": "age", "type": "INTEGER"},
    {"field": "office", "type": "STRING"},
]
PERSON_SCHEMA = schema_from_fields(PERSON_FIELDS)
PERSON_COLUMNS = ["name", "age", "office"]

# The standard rules: office must not be empty, then age must not be null.
STANDARD_RULES = [
    {"field": "office", "validations": ["notEmpty"]},
    {"field": "age", "validations": ["notNull"]},
]
STAMP = [{"name": "dt", "function": "current_timestamp"}]

JSON_SOURCES = ("hq_people", "branch_people")
CSV_SOURCES = ("agency_people",)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join(tables_dir, f"{name}.parquet"))


_landing_lock = threading.Lock()
_landing_roots: dict[tuple[str, str], str] = {}


LANDING_ROOT_CONF = "spark.rowgate.landing.root"


def landing_root(spark: SparkSession, tables_dir: str) -> str:
    """The folder holding ``landing/<source>/ingest_date=<day>/<file>``.

    Where the landed files already exist, set ``spark.rowgate.landing.root``
    to the folder holding ``landing/`` and they are read in place. Otherwise
    the files are laid out from the ``landing_files`` and ``landing_lines``
    tables, once per session and tables folder.
    """
    existing = spark.conf.get(LANDING_ROOT_CONF, None)
    if existing:
        return existing
    key = (spark.sparkContext.applicationId, tables_dir)
    with _landing_lock:
        if key in _landing_roots and not path_exists(spark, join(_landing_roots[key], "landing")):
            del _landing_roots[key]
        if key not in _landing_roots:
            root = new_run_dir(spark, "landing")
            materialize_landing(
                spark, table(spark, tables_dir, "landing_files"), table(spark, tables_dir, "landing_lines"), root
            )
            _landing_roots[key] = root
        return _landing_roots[key]


def json_source(name: str, *, discover_partitions: bool = False, options: dict | None = None) -> dict:
    """A JSON Lines landing source with the person schema.

    Files are looked up recursively, so the table has exactly the declared
    columns; ``discover_partitions`` instead adds ``ingest_date`` from the
    ``ingest_date=<day>`` folders.
    """
    opts = dict(options or {})
    if not discover_partitions:
        opts.setdefault("recursiveFileLookup", True)
    return {
        "name": name,
        "format": "JSON",
        "paths": [f"landing/{name}/"],
        "schema": PERSON_FIELDS,
        "options": opts,
    }


def agency_table(spark: SparkSession, tables_dir: str, root: str, header: bool | None = None,
                 schema=PERSON_SCHEMA, with_file_path: bool = False) -> DataFrame:
    return read_csv_by_layout(
        spark, table(spark, tables_dir, "landing_files"), root, "agency_people", schema,
        header=header, with_file_path=with_file_path,
    )


#: Where a row stands in its file; only of use in the stage that reads it.
POSITION = "position"


def _with_position(rows: DataFrame) -> DataFrame:
    # a file's splits may be read in any order, but each is read from start to end
    return rows.withColumn(POSITION, F.struct(F.input_file_block_start().alias("split"), F.monotonically_increasing_id().alias("row")))


def person_rows(spark: SparkSession, tables_dir: str, files: DataFrame | None = None, whole_folders: bool = True) -> DataFrame:
    """Person rows of the three landing sources: source_name, file_path, position, name, age, office.

    Within a file, ``position`` grows from line to line.

    ``files`` (rows of ``landing_files``) limits what is read; set
    ``whole_folders`` to False if it lacks some files of a folder. The JSON
    sources are one scan over all their folders (the source is taken from each
    file's path); the CSV source is one scan per file layout.
    """
    root = landing_root(spark, tables_dir)
    both = json_source("hq_people")
    both["paths"] = [f"landing/{s}/" for s in JSON_SOURCES]
    if files is not None:
        path = F.regexp_extract("file_name", "^(.*)/", 1) if whole_folders else F.col("file_name")
        wanted = files.filter(F.col("source_name").isin(*JSON_SOURCES)).select(path.alias("path"))
        named = [row.path for row in (wanted.distinct() if whole_folders else wanted).collect()]
        both["paths"] = named if whole_folders else folders_of(named)
    cols = ["file_path", POSITION, *PERSON_COLUMNS]
    json_rows = None
    if both["paths"]:
        rows = read_source(spark, both, root, "file_path")
        if not whole_folders:
            rows = only_files(rows, named)
        json_rows = _with_position(rows).select(landing_source(F.col("file_path")).alias("source_name"), *cols)
        if files is not None and files.filter(F.col("source_name").isin(*CSV_SOURCES)).isEmpty():
            return json_rows
    csv_rows = read_csv_by_layout(spark, table(spark, tables_dir, "landing_files") if files is None else files, root, "agency_people",
                                  PERSON_SCHEMA, with_file_path=True, whole_folders=whole_folders)
    tagged = _with_position(csv_rows).select(F.lit("agency_people").alias("source_name"), *cols)
    return tagged if json_rows is None else json_rows.unionByName(tagged)


def utc_day(ts_col: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts_col) / F.lit(86400)).cast("int"))


def standard_steps(source: str, rules: list[dict] | None = None) -> list[dict]:
    return [
        {"name": "validation", "type": "validate_fields", "input": source,
         "params": {"validations": STANDARD_RULES if rules is None else rules}},
        {"name": "stamp", "type": "add_fields", "input": source, "params": {"addFields": STAMP}},
    ]


def ok_ko_sinks(source: str, out: str, ok_format: str = "csv", ko_format: str = "json",
                mode: str = "OVERWRITE") -> list[dict]:
    return [
        {"input": source, "name": "ok", "type": "ok", "paths": [join(out, "ok", source)],
         "format": ok_format, "saveMode": mode},
        {"input": source, "name": "ko", "type": "ko", "paths": [join(out, "ko", source)],
         "format": ko_format, "saveMode": mode},
    ]


def routed_rows(df: DataFrame, columns: list[str], extra: dict | None = None) -> DataFrame:
    """The rows an ``ok`` and a ``ko`` sink take, tagged ``sink`` after the ``extra`` literals.

    ``columns`` lists the output columns after ``sink``; ``validation_errors``
    among them is NULL for ok rows, as the ok output has no such column. Rows
    with a NULL error text reach neither sink.
    """
    errors = F.col(ERROR_COLUMN)
    out = [F.lit(v).alias(k) for k, v in (extra or {}).items()]
    out.append(F.when(errors == "[]", F.lit("ok")).otherwise(F.lit("ko")).alias("sink"))
    for c in columns:
        if c == ERROR_COLUMN:
            out.append(F.when(errors == "[]", F.lit(None).cast("string")).otherwise(errors).alias(c))
        else:
            out.append(F.col(c))
    return df.filter(errors.isNotNull()).select(*out)


def rules_by_source(spark: SparkSession, tables_dir: str) -> dict[str, list[dict]]:
    """Every source's rules from ``field_rules``, in position order.

    ``field_rules`` is configuration (a few rows per source), so it is read
    once and turned into validation lists on the driver.
    """
    rows = (
        table(spark, tables_dir, "field_rules")
        .select("source_name", "position", "rule_id", "field", "rule")
        .orderBy("source_name", "position", "rule_id")
        .collect()
    )
    out: dict[str, list[dict]] = {}
    for r in rows:
        out.setdefault(r["source_name"], []).append({"field": r["field"], "validations": [r["rule"]]})
    return out


def rules_for(spark: SparkSession, tables_dir: str, source_name: str) -> list[dict]:
    """The rules ``field_rules`` lists for one source, in position order."""
    return rules_by_source(spark, tables_dir).get(source_name, [])


def run_dir(spark: SparkSession, label: str) -> str:
    return new_run_dir(spark, label)


__all__ = [
    "CSV_SOURCES",
    "JSON_SOURCES",
    "PERSON_COLUMNS",
    "PERSON_FIELDS",
    "PERSON_SCHEMA",
    "STAMP",
    "STANDARD_RULES",
    "agency_table",
    "json_source",
    "landing_root",
    "ok_ko_sinks",
    "person_rows",
    "routed_rows",
    "rules_by_source",
    "rules_for",
    "run_dir",
    "source_folder",
    "standard_steps",
    "table",
    "utc_day",
]
