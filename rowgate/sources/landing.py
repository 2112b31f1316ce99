"""Lay landed files out on a file system from their recorded lines.

The landing zone is held as two tables: one row per delivered file
(``landing_files``: id, relative ``file_name``, format, CSV layout, days) and
one row per physical line (``landing_lines``: file id, line number, text).
``materialize_landing`` writes each file at ``<root>/<file_name>`` holding its
lines in increasing ``line_no``, each followed by one line feed, in UTF-8,
byte for byte. A ``(file_id, line_no)`` recorded twice is written once. A
file with no lines is written empty.

How it scales: lines are range-partitioned on ``(file_id, line_no)``, so a
single huge file (a bulk export may hold a tenth of all lines) is spread over
many tasks instead of landing on one. Each task streams its sorted slice into
one chunk file per file it touches, straight from Arrow buffers; a second, per-file step appends the few
chunks of each file in order. Only that byte copy is sequential per file,
which producing a single file requires anyway.

Lost executors and duplicate task attempts are safe: chunk names carry the
task attempt id and only the paths reported by the attempt Spark keeps are
used; a final file is written under a temporary name and moved into place.
Chunks are removed only after the whole job has succeeded. The job runs
eagerly and the returned DataFrame reads its manifest, so evaluating it again
never rewrites files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.workspace import join, local_path

MANIFEST_SCHEMA = "file_id long, file_name string, lines long"
_CHUNK_SCHEMA = "file_id long, first_line long, path string, lines long"


def open_fs(path: str) -> tuple[pafs.FileSystem, str]:
    """A pyarrow file system and the path within it, for local or remote URIs."""
    local = local_path(path)
    if local is not None:
        return pafs.LocalFileSystem(), local
    return pafs.FileSystem.from_uri(path)


def _attempt_id() -> int:
    context = TaskContext.get()
    return context.taskAttemptId() if context is not None else 0


def _line_bytes(lines: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Each line followed by a line feed, as one data buffer and per-line offsets.

    The joining runs in Arrow's compute kernels: no Python object is made per line.
    """
    joined = pc.binary_join_element_wise(pc.fill_null(lines, ""), "", "\n")
    width = np.int64 if pa.types.is_large_string(joined.type) else np.int32
    offsets = np.frombuffer(joined.buffers()[1], dtype=width)[joined.offset: joined.offset + len(joined) + 1]
    return joined.buffers()[2], offsets


def _write_chunks(chunk_root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_fs(chunk_root)
        attempt = _attempt_id()
        done = []
        state = {"file": None, "first": None, "count": 0, "stream": None, "path": None}
        last_key = None

        def close():
            if state["stream"] is not None:
                state["stream"].close()
                done.append((state["file"], state["first"], state["path"], state["count"]))
                state["stream"] = None

        for batch in batches:
            if batch.num_rows == 0:
                continue
            fid = batch.column("file_id").to_numpy(zero_copy_only=False)
            lno = batch.column("line_no").to_numpy(zero_copy_only=False)
            # Rows arrive sorted, so a repeated (file_id, line_no) follows its twin.
            dup = np.zeros(batch.num_rows, dtype=bool)
            dup[1:] = (fid[1:] == fid[:-1]) & (lno[1:] == lno[:-1])
            dup[0] = last_key == (int(fid[0]), int(lno[0]))
            last_key = (int(fid[-1]), int(lno[-1]))
            keep = ~dup
            if not keep.any():
                continue
            kfid, klno = fid[keep], lno[keep]
            data, offsets = _line_bytes(batch.column("line").filter(pa.array(keep)))
            starts = np.flatnonzero(np.r_[True, kfid[1:] != kfid[:-1]])
            ends = np.r_[starts[1:], len(kfid)]
            for s, e in zip(starts, ends):
                file_id = int(kfid[s])
                if file_id != state["file"]:
                    close()
                    state.update(file=file_id, first=int(klno[s]), count=0)
                    fs.create_dir(f"{base}/{file_id}", recursive=True)
                    state["path"] = f"{base}/{file_id}/{state['first']:020d}-{attempt}"
                    state["stream"] = fs.open_output_stream(state["path"])
                lo, hi = int(offsets[s]), int(offsets[e])
                state["stream"].write(data.slice(lo, hi - lo))
                state["count"] += int(e - s)
        close()
        if done:
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("file_id", "first_line", "path", "lines"), row)) for row in done],
                schema=pa.schema([("file_id", pa.int64()), ("first_line", pa.int64()),
                                  ("path", pa.string()), ("lines", pa.int64())]),
            )

    return run


def _concat_files(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = open_fs(root)
        attempt = _attempt_id()
        for batch in batches:
            rows = []
            for rec in batch.itertuples(index=False):
                target = f"{base}/{rec.file_name}"
                parent = target.rsplit("/", 1)[0]
                fs.create_dir(parent, recursive=True)
                chunks = sorted(rec.chunks, key=lambda c: c["first_line"]) if rec.chunks is not None else []
                temporary = f"{parent}/.{rec.file_id}-{attempt}.tmp"
                with fs.open_output_stream(temporary) as out:
                    for c in chunks:
                        with fs.open_input_stream(c["path"]) as src:
                            while True:
                                buf = src.read(1 << 22)
                                if not buf:
                                    break
                                out.write(buf)
                fs.move(temporary, target)
                lines = int(rec.lines) if rec.lines == rec.lines and rec.lines is not None else 0
                rows.append((int(rec.file_id), rec.file_name, lines))
            yield pd.DataFrame(rows, columns=["file_id", "file_name", "lines"])

    return run


def materialize_landing(spark: SparkSession, files: DataFrame, lines: DataFrame, root: str,
                        partitions: int | None = None) -> DataFrame:
    """Write every landed file under ``root``; returns ``file_id, file_name, lines``.

    ``lines`` counts the distinct ``line_no`` written to the file.
    """
    run_id = uuid.uuid4().hex[:12]
    chunk_root = join(root, f"_chunks-{run_id}")
    manifest_path = join(root, f"_manifest-{run_id}")
    # As many ranges as the input has splits (one per ~128 MB read), so the
    # shuffle grows with the data; never fewer than the cluster's cores.
    n = partitions or max(lines.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    ordered = (
        lines.select("file_id", "line_no", "line")
        .repartitionByRange(n, "file_id", "line_no")
        .sortWithinPartitions("file_id", "line_no")
    )
    chunks = ordered.mapInArrow(_write_chunks(chunk_root), _CHUNK_SCHEMA)
    per_file = chunks.groupBy("file_id").agg(
        F.sum("lines").alias("lines"),
        F.collect_list(F.struct("first_line", "path")).alias("chunks"),
    )
    todo = files.select("file_id", "file_name").join(per_file, "file_id", "left")
    # Spark sees only a small table of names here; the bytes behind them need the whole cluster.
    todo = todo.repartition(n, "file_id")
    written = todo.mapInPandas(_concat_files(root), MANIFEST_SCHEMA)
    written.write.mode("errorifexists").parquet(manifest_path)
    fs, base = open_fs(chunk_root)
    if fs.get_file_info(base).type != pafs.FileType.NotFound:
        fs.delete_dir(base)
    return spark.read.parquet(manifest_path)


def source_folder(root: str, source_name: str) -> str:
    """The folder of a configured landing source: ``<root>/landing/<source>``."""
    return join(root, "landing", source_name)


# CSV reader options for landed person files: a doubled quote inside a quoted
# field stands for one quote.
CSV_QUOTING = {"quote": '"', "escape": '"'}


def csv_layouts(files: DataFrame, source_name: str, whole_folders: bool = True) -> list[tuple[str, bool, list[str]]]:
    """``(separator, header, [path, ...])`` for each CSV layout of a source; one reader call can take a layout.

    A folder whose files share a layout is one path, however many they are. Only
    where layouts are mixed, or ``files`` doesn't hold ``whole_folders``, are files
    named one by one, as Spark's own file listing does.
    """
    layout = F.struct(F.coalesce("csv_sep", F.lit(",")).alias("sep"), F.coalesce("csv_header", F.lit(False)).alias("header"))
    mine = files.filter((F.col("source_name") == source_name) & (F.upper("format") == "CSV")).select(
        "file_name", F.regexp_extract("file_name", "^(.*)/", 1).alias("path"), layout.alias("layout"))
    if whole_folders:
        alike = F.min("layout") == F.max("layout")
        named = F.when(~alike, F.collect_list(F.struct(F.col("file_name").alias("path"), "layout")))
        folders = mine.groupBy("path").agg(F.min("layout").alias("layout"), named.alias("named"))
        mine = folders.select(F.inline(F.coalesce("named", F.array(F.struct("path", "layout")))))
    else:
        mine = mine.select(F.col("file_name").alias("path"), "layout")
    found: dict[tuple[str, bool], list[str]] = {}
    for row in mine.collect():
        found.setdefault((row.layout.sep, row.layout.header), []).append(row.path)
    return [(*key, sorted(found[key])) for key in sorted(found)]


def folders_of(names: list[str]) -> list[str]:
    """The folders that hold these files, each once."""
    return sorted({name.rpartition("/")[0] for name in names})


def only_files(rows: DataFrame, names: list[str]) -> DataFrame:
    """The rows of these landed files, from a table bound to their folders.

    Spark drops the other files while it plans the scan, so they aren't opened. Binding folders spares it a task for
    each file's status. A file that isn't there is an error, as if it had been bound by its name.
    """
    there = {found[0] for path in rows.inputFiles() if (found := re.search(LANDED_NAME, path))}
    if missing := set(names) - there:
        raise FileNotFoundError(f"{len(missing)} landed files are missing, such as {min(missing)}")
    wanted = F.split(F.lit("\0".join(names)), r"\x00")
    return rows.filter(F.array_contains(wanted, landing_file_name(F.col("_metadata.file_path"))))


def _same_columns(parts: list[DataFrame], titles: list[str]) -> list[DataFrame]:
    """Name unnamed columns by position; a column whose type differs between layouts is text in all of them."""
    named = [df.withColumnsRenamed({f"_c{k}": title for k, title in enumerate(titles)}) for df in parts]
    kinds: dict[str, set[str]] = {}
    for column, kind in (x for df in named for x in df.dtypes):
        kinds.setdefault(column.lower(), set()).add(kind)
    mixed = [{c: df[f"`{c}`"].cast("string") for c in df.columns if len(kinds[c.lower()]) > 1} for df in named]
    return [df.withColumns(casts) if casts else df for df, casts in zip(named, mixed, strict=True)]


def read_csv_by_layout(spark: SparkSession, files: DataFrame, root: str, source_name: str,
                       schema, header: bool | None = None, options: dict | None = None,
                       with_file_path: bool = False, whole_folders: bool = True) -> DataFrame:
    """Read every CSV file of a landing source, each with its own separator and header.

    One Spark read per layout, unioned. ``header`` forces the header setting
    for all files (``False`` reads header lines as data). ``schema`` binds
    columns by position; ``None`` lets each layout infer its own types. Files
    without a header then take the names of those with one, by position. Set
    ``whole_folders`` to False if ``files`` lacks some files of a folder.
    """
    parts, titles = [], []
    for sep, has_header, names in csv_layouts(files, source_name, whole_folders):
        reader = spark.read.options(**CSV_QUOTING).option("sep", sep)
        reader = reader.option("header", str(has_header if header is None else header).lower())
        if options:
            reader = reader.options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        by_folder = not whole_folders and schema is not None  # types are inferred from the named files only
        df = reader.csv([join(root, n) for n in (folders_of(names) if by_folder else names)])
        if by_folder:
            df = only_files(df, names)
        if with_file_path:
            df = df.withColumn("file_path", F.col("_metadata.file_path"))
        parts.append(df)
        if has_header:
            titles = titles or [c for c in df.columns if c != "file_path"]
    if not parts:
        empty = spark.createDataFrame([], schema) if schema is not None else spark.createDataFrame([], "value string")
        return empty.withColumn("file_path", F.lit(None).cast("string")) if with_file_path else empty
    if schema is None:
        parts = _same_columns(parts, titles)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=schema is None)
    return out


def landing_source(file_path_col):
    """The source name in a ``.../landing/<source>/ingest_date=<day>/<file>`` URI column."""
    return F.regexp_extract(file_path_col, r"landing/([^/]+)/[^/]+/[^/]+$", 1)


LANDED_NAME = r"(landing/[^/]+/ingest_date=[^/]+/[^/]+)$"


def landing_file_name(file_path_col):
    """The ``landing/<source>/ingest_date=<day>/<file>`` part of a file URI column."""
    return F.regexp_extract(file_path_col, LANDED_NAME, 1)


def ingest_day(file_path_col):
    """The day in the ``ingest_date=<day>`` folder of a file URI column."""
    return F.to_date(F.regexp_extract(file_path_col, r"/ingest_date=([0-9-]+)/", 1))
