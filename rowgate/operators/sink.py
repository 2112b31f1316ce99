"""Write a table's ``ok``, ``ko`` or ``all`` rows to one or more paths.

A sink is ``{input, type, paths, name?, format?, saveMode?, options?}``. The
format defaults to JSON Lines and the save mode to **overwrite**; both go
straight to Spark, in any case. CSV is always written with a header line.
Each path gets a full copy. Writes never repartition or coalesce: every task
writes its own part file, so a write scales with the cluster.

Besides Spark's own save modes, ``overwrite_folders`` replaces only those
``partitionBy`` folders that the rows belong to. All others keep their files,
also a folder whose rows are all gone.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F

from rowgate.errors import ERROR_PROCESSING_SINK, ERROR_WRITING_PATH
from rowgate.operators.route import route
from rowgate.workspace import path_exists, resolve

DEFAULT_FORMAT = "JSON"
DEFAULT_MODE = "OVERWRITE"
OVERWRITE_FOLDERS = "overwrite_folders"


def sink_paths(sink: dict, root: str | None = None) -> list[str]:
    paths = sink["paths"]
    if isinstance(paths, str):
        paths = [paths]
    return [resolve(root, p) for p in paths]


@contextmanager
def _explained(what: str) -> Iterator[None]:
    """Put what was being done in front of an error's own text."""
    try:
        yield
    except Exception as cause:
        raise RuntimeError(f"{what}: {cause}") from cause


def prepare_writer(df: DataFrame, fmt: str, mode: str, options: dict | None = None,
                   partition_by: list[str] | None = None) -> DataFrameWriter:
    """A writer that lacks only its path, so every target of a sink is written alike.

    A partitioned write is rebalanced on its partition columns first: each
    folder then gets a few large files instead of one small file per task,
    and adaptive execution splits a day holding a large share of the rows.
    """
    defaults = {"header": True} if fmt.lower() == "csv" else {}
    columns = partition_by or []
    if mode.lower() == OVERWRITE_FOLDERS:
        if not columns:
            raise ValueError(f"save mode {OVERWRITE_FOLDERS} needs partitionBy")
        mode, defaults = "overwrite", {**defaults, "partitionOverwriteMode": "dynamic"}
    rows = df.hint("rebalance", *columns) if columns else df
    # Spark turns booleans into the words that its readers and writers know
    return rows.write.format(fmt).mode(mode.lower()).options(**defaults).options(**(options or {})).partitionBy(*columns)


def write_to_paths(df: DataFrame, fmt: str, mode: str, paths: list[str], options: dict | None = None,
                   partition_by: list[str] | None = None) -> None:
    """Write ``df`` to every path; a failure names the path."""
    writer = prepare_writer(df, fmt, mode, options, partition_by)
    for path in paths:
        with _explained(f"{ERROR_WRITING_PATH} '{path}'"):
            writer.save(path)


def write_sink(df: DataFrame, sink: dict, root: str | None = None) -> int:
    """Route ``df`` by the sink's type and write it; returns the rows written, once for all paths.

    Rows are counted as they are written, so no target is read again. Any failure is raised as ``RuntimeError('Error processing sink ...')``.
    """
    with _explained(f"{ERROR_PROCESSING_SINK} ({sink.get('type')} rows of {sink.get('input')} to {sink.get('paths')})"):
        fmt, mode = sink.get("format") or DEFAULT_FORMAT, sink.get("saveMode") or DEFAULT_MODE
        paths, counted = sink_paths(sink, root), Observation()
        if mode.lower() == "ignore":  # a skipped write would be counted as one of no rows
            paths = [path for path in paths if not path_exists(df.sparkSession, path)]
        rows = route(df, sink["type"]).observe(counted, F.count(F.lit(1)).alias("rows"))
        write_to_paths(rows, fmt, mode, paths, sink.get("options"), sink.get("partitionBy"))
        return counted.get["rows"] if paths else 0


def write_sinks(tables: dict[str, DataFrame], sinks: list[dict], root: str | None = None) -> list[int]:
    """Run sinks in order and count each one's rows; the first failure stops the run and earlier writes stay."""
    counts = []
    for sink in sinks:
        name = sink.get("input")
        if name not in tables:
            raise RuntimeError(f"{ERROR_PROCESSING_SINK}: there is no table {name!r}")
        counts.append(write_sink(tables[name], sink, root))
    return counts
