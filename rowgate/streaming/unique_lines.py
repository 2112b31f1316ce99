"""Let each delivered line through once, even if its file is delivered again.

Lines come as a stream of records (source_name, ingest_date, line_no, line, arrived_at).
A line that repeats one of the same source, day and number is dropped. What has been
seen is kept as digests in the stream's state, across restarts, and forgotten once no
repeat has to be expected any more; so the state holds the lines of that time, not all.
On a cluster, keep it in RocksDB (``spark.sql.streaming.stateStore.providerClass``).

The lines that remain are written as text files by source and day. They can be read
like landed files, also by the ingest stream, which so needs no state of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LINE_RECORD = "source_name string, ingest_date date, line_no long, line string, arrived_at timestamp"
FOLDERS = ["source_name", "ingest_date"]


def unique_lines(lines: DataFrame, remember: str = "30 days") -> DataFrame:
    """The lines without repeats that arrive up to ``remember`` after the first; text counts exactly."""
    known = lines.withColumn("digest", F.sha2("line", 256)).withWatermark("arrived_at", remember)
    return known.dropDuplicatesWithinWatermark([*FOLDERS, "line_no", "digest"]).drop("digest")


def start_unique_lines(lines: DataFrame, target: str, checkpoint: str, *, remember: str = "30 days", available_now: bool = False) -> StreamingQuery:
    """Append the unique lines to text files in ``target``; its own log tells readers which files are complete."""
    rows = unique_lines(lines, remember).select("line", *FOLDERS)
    writer = rows.writeStream.format("text").partitionBy(*FOLDERS).option("path", target).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
