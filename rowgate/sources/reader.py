"""Bind configured sources to lazy DataFrames.

A source is ``{name, format, paths, schema?, options?}``. The format and the
options go straight to Spark's file readers, so every path-based format the
session knows (JSON, CSV, Parquet, ORC, text, ...) works, with globs and
``key=value`` partition discovery. A declared schema fixes names, order and
types; without one the data decides.

JSON in ``DROPMALFORMED`` or ``FAILFAST`` mode (line-delimited, with a
declared schema) is read as text and parsed with ``from_json`` and every
declared field: Spark's JSON scan parses only the columns a query reads, so
whether a line is dropped, or a read fails, would otherwise depend on the
columns a later step uses. The default ``PERMISSIVE`` mode uses Spark's JSON
scan, which keeps a nested value's text exactly as written. Inferred JSON
schemas treat keys as case-sensitive, as JSON does (``Name`` is not ``name``).

Binding a JSON source turns ``spark.sql.json.filterPushdown.enabled`` off for
the whole session. Pushed into the parser, a filter would be judged on the
values read before a line turned out malformed, and such a line would be
dropped instead of becoming an all-NULL row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate.errors import ERROR_READING_SOURCES
from rowgate.workspace import resolve

CORRUPT_COLUMN = "_corrupt_record"

# Reader options that select files rather than shape the parse; the text
# reader takes them when JSON is parsed from lines.
_FILE_OPTIONS = {
    "pathglobfilter",
    "recursivefilelookup",
    "modifiedbefore",
    "modifiedafter",
    "basepath",
    "ignorecorruptfiles",
    "ignoremissingfiles",
    "linesep",
}


def source_paths(source: dict, root: str | None = None) -> list[str]:
    """The source's paths as a list, a single string counting as one path."""
    paths = source["paths"]
    if isinstance(paths, str):
        paths = [paths]
    return [resolve(root, p) for p in paths]


def _options(source: dict) -> dict[str, str]:
    opts = source.get("options") or {}
    out = {}
    for k, v in opts.items():
        out[k] = str(v).lower() if isinstance(v, bool) else str(v)
    return out


def declared_schema(source: dict) -> T.StructType | None:
    from rowgate.sources.schema import schema_from_fields

    fields = source.get("schema") or []
    if not fields:
        return None
    return schema_from_fields(fields)


def _json_lines(spark: SparkSession, paths: list[str], schema: T.StructType, opts: dict[str, str],
                mode: str, file_path_column: str | None) -> DataFrame:
    file_opts = {k: v for k, v in opts.items() if k.lower() in _FILE_OPTIONS}
    parse_opts = {k: v for k, v in opts.items() if k.lower() not in _FILE_OPTIONS and k.lower() != "mode"}
    lines = spark.read.options(**file_opts).text(paths)
    extra = [c for c in lines.columns if c != "value"]
    if file_path_column:
        lines = lines.withColumn(file_path_column, F.col("_metadata.file_path"))
        extra.append(file_path_column)
    if mode == "FAILFAST":
        parse_opts["mode"] = "FAILFAST"
    fields = list(schema.fields)
    if mode == "DROPMALFORMED" and CORRUPT_COLUMN not in schema.names:
        fields.append(T.StructField(CORRUPT_COLUMN, T.StringType()))
        parse_opts["columnNameOfCorruptRecord"] = CORRUPT_COLUMN
    # explode(array(...)) parses each line once, below the filters that follow;
    # a NULL parse is an empty or white-space line, which gives no row.
    parsed = lines.select(
        F.explode(F.array(F.from_json("value", T.StructType(fields), parse_opts))).alias("r"), *extra
    )
    kept = parsed.filter(F.col("r").isNotNull())
    if mode == "DROPMALFORMED":
        kept = kept.filter(F.col(f"r.{CORRUPT_COLUMN}").isNull())
    return kept.select(*[F.col("r")[f.name].alias(f.name) for f in schema.fields], *extra)


def _case_sensitive(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.caseSensitive", "false").lower() == "true"


def _inferred_json(spark: SparkSession, paths: list[str], opts: dict[str, str],
                   file_path_column: str | None) -> DataFrame:
    """Infer a JSON schema the way JSON spells keys: case counts.

    Inference runs in a child session that resolves names case-sensitively.
    When no two inferred names differ only in case, the table is read in the
    caller's session with that schema; otherwise it stays in the child
    session, the only place such a table can exist. The child session has the
    caller's settings, such as the time zone.
    """
    exact = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            exact.conf.set(name, value)
    exact.conf.set("spark.sql.caseSensitive", "true")
    inferred = exact.read.format("json").options(**opts).load(paths)
    lowered = [n.lower() for n in inferred.columns]
    if len(set(lowered)) == len(lowered):
        df = spark.read.format("json").options(**opts).schema(inferred.schema).load(paths)
    else:
        df = inferred
    if file_path_column:
        df = df.withColumn(file_path_column, F.col("_metadata.file_path"))
    return df


def _lower_keys(opts: dict[str, str]) -> dict[str, str]:
    return {k.lower(): v for k, v in opts.items()}


def read_source(spark: SparkSession, source: dict, root: str | None = None,
                file_path_column: str | None = None) -> DataFrame:
    """Bind one source. Relative paths resolve against ``root``.

    ``file_path_column`` adds a column holding each row's file URI. Any
    failure (missing key, missing path, bad schema, unknown format) is raised
    as ``RuntimeError('Error reading sources: ...')``.
    """
    try:
        fmt = source["format"]
        paths = source_paths(source, root)
        schema = declared_schema(source)
        opts = _options(source)
        low = _lower_keys(opts)
        mode = low.get("mode", "PERMISSIVE").upper()
        if fmt.lower() == "json" and schema is not None and mode in ("DROPMALFORMED", "FAILFAST") \
                and low.get("multiline", "false").lower() != "true" and "encoding" not in low and "charset" not in low:
            df = _json_lines(spark, paths, schema, opts, mode, file_path_column)
            df.schema  # resolve now, so a missing path fails here
            return df
        if fmt.lower() == "json":
            # the parser would judge a malformed line by the values before its fault and lose it
            spark.conf.set("spark.sql.json.filterPushdown.enabled", "false")
        if schema is None and fmt.lower() == "json" and not _case_sensitive(spark):
            return _inferred_json(spark, paths, opts, file_path_column)
        reader = spark.read.format(fmt).options(**opts)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(paths)
        if file_path_column:
            df = df.withColumn(file_path_column, F.col("_metadata.file_path"))
        return df
    except Exception as e:
        raise RuntimeError(f"{ERROR_READING_SOURCES}: {e}") from e


def read_sources(spark: SparkSession, sources: list[dict], root: str | None = None) -> dict[str, DataFrame]:
    """Bind several named sources; each name gives its own independent table.

    A name given twice is refused, before anything is read.
    """
    names = [s.get("name") if isinstance(s, dict) else None for s in sources]
    seen: set = set()
    for n in names:
        if n is None:
            raise RuntimeError(f"{ERROR_READING_SOURCES}: a source has no name")
        if n in seen:
            raise RuntimeError(f"{ERROR_READING_SOURCES}: source name {n!r} given twice")
        seen.add(n)
    return {s["name"]: read_source(spark, s, root) for s in sources}
