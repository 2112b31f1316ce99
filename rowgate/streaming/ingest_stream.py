"""Pick up landed files as they arrive, validate them and append ok and ko rows.

A file stream reads new files under the source folders with a declared
schema. Every micro-batch is validated, stamped with its own instant and
split into ok and ko rows. The stream's checkpoint records which files were
taken, so a restart resumes where the last run stopped: no file is read twice
and none is skipped.

Each batch writes into its own ``batch=<id>`` folder of each target in
overwrite mode. A batch that is replayed after a failure (its writes done but
its commit lost) therefore replaces its own earlier output instead of
appending it twice, which makes the appends exactly-once. Readers see one
growing table per target, with ``batch`` as a partition column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowgate.operators.add_fields import add_fields
from rowgate.operators.route import route
from rowgate.operators.sink import write_to_paths
from rowgate.operators.validate import validate_fields
from rowgate.sources.landing import landing_source
from rowgate.sources.reader import declared_schema
from rowgate.workspace import join


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let Spark look up files in a few tasks for each core, as long as this lasts.

    A file stream looks up each new file once more when it reads it. By default that is a task for every file, up to
    10,000, and each sends its own result to the driver. Streams read this setting at every batch, so keep it until they end.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def batch_writer(validations: list[dict], fields: list[dict], ok_path: str, ko_path: str,
                 ok_format: str = "csv", ko_format: str = "json"):
    """The per-micro-batch step: validate, stamp with the batch's instant, write ok and ko.

    Each batch replaces its own ``batch=<id>`` folder, so running a batch id
    again leaves the same rows as running it once.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        run_ts = dt.datetime.now(dt.timezone.utc)
        labelled = add_fields(validate_fields(batch, validations), fields, run_ts)
        labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_to_paths(route(labelled, "ok"), ok_format, "overwrite", [join(ok_path, f"batch={batch_id}")])
            write_to_paths(route(labelled, "ko"), ko_format, "overwrite", [join(ko_path, f"batch={batch_id}")])
        finally:
            labelled.unpersist()

    return write_batch


def start_ingest_stream(
    spark: SparkSession,
    source: dict,
    validations: list[dict],
    fields: list[dict],
    ok_path: str,
    ko_path: str,
    checkpoint: str,
    *,
    ok_format: str = "csv",
    ko_format: str = "json",
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    with_source_name: bool = True,
) -> StreamingQuery:
    """Start the stream for a configured file source (all its paths, globs allowed).

    ``available_now`` processes what is there and stops, which suits
    scheduled runs; otherwise the stream keeps polling for new files.
    """
    schema = declared_schema(source)
    if schema is None:
        raise ValueError("a streaming source needs a declared schema")
    paths = source["paths"]
    reader = spark.readStream.format(source["format"]).schema(schema)
    for k, v in (source.get("options") or {}).items():
        reader = reader.option(k, str(v).lower() if isinstance(v, bool) else str(v))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    streams = [reader.load(path) for path in ([paths] if isinstance(paths, str) else paths)]
    if with_source_name:  # a union no longer knows its files
        streams = [one.withColumn("source_name", landing_source(F.col("_metadata.file_path"))) for one in streams]
    stream = reduce(DataFrame.unionAll, streams)

    write_batch = batch_writer(validations, fields, ok_path, ko_path, ok_format, ko_format)
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
