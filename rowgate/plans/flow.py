"""Run a flow document: bind sources, apply steps, write sinks.

Naming rules for step and sink inputs:

* a **source name** means that source's table as it stands: a step on it
  replaces it, so a sink sees the table after all of its steps;
* a **step name** means the table just after that step; a step that reads it
  starts a branch and leaves the source as it was.

A source name wins a clash with a step name. Steps are plain callables
``fn(df, params) -> DataFrame``; callers add their own under new type names.
The whole document is checked before anything is read, so an invalid
document reads nothing and writes nothing.

One run has one processing instant: ``current_timestamp`` becomes a literal
fixed at the start of the run, so every output of the run carries the same
value even when a table is computed again for a second sink or after a lost
executor.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from rowgate.errors import ConfigError
from rowgate.operators import add_fields as add_fields_op
from rowgate.operators import validate as validate_op
from rowgate.operators.sink import write_sinks
from rowgate.plans.config import check_config, check_overwrites
from rowgate.sources.reader import read_sources

Step = Callable[[DataFrame, dict], DataFrame]


def builtin_steps(run_ts: dt.datetime | None) -> dict[str, Step]:
    return {
        "validate_fields": validate_op.apply,
        "add_fields": lambda df, params: add_fields_op.apply(df, params, run_ts),
    }


def checked(config: object, steps: dict[str, Step] | None = None,
            source_root: str | None = None, sink_root: str | None = None,
            bound: dict[str, DataFrame] | None = None) -> dict:
    """The parsed document, or the engine's exception for its first fault."""
    try:
        return check_config(config, (steps or {}).keys(), source_root, sink_root, (bound or {}).keys())
    except ConfigError as e:
        raise e.as_engine_error() from e


def apply_steps(tables: dict[str, DataFrame], step_list: list[dict], registry: dict[str, Step]) -> dict[str, DataFrame]:
    """Apply steps in list order; returns the named tables (sources win clashes)."""
    current = dict(tables)
    after_step: dict[str, DataFrame] = {}
    for step in step_list:
        fn = registry[step["type"]]
        name = step["input"]
        params = step.get("params") or {}
        if name in current:
            result = fn(current[name], params)
            current[name] = result
        else:
            result = fn(after_step[name], params)
        if isinstance(step.get("name"), str):
            after_step[step["name"]] = result
    return {**after_step, **current}


def build_tables(spark: SparkSession, config: object, *, steps: dict[str, Step] | None = None,
                 run_ts: dt.datetime | None = None, source_root: str | None = None,
                 sink_root: str | None = None, bound: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Bind the document's sources and apply its steps; nothing is written.

    Returns a lazy table per source name, plus one per named step. ``bound``
    adds tables the caller has bound itself, under their own names.
    """
    doc = checked(config, steps, source_root, sink_root, bound)
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    registry = {**builtin_steps(run_ts), **(steps or {})}
    tables = {**read_sources(spark, doc["sources"], source_root), **(bound or {})}
    return apply_steps(tables, doc["transformations"], registry)


@dataclass
class RunResult:
    run_ts: dt.datetime
    tables: dict[str, DataFrame] = field(default_factory=dict)


def run_flow(spark: SparkSession, config: object, *, steps: dict[str, Step] | None = None,
             run_ts: dt.datetime | None = None, source_root: str | None = None,
             sink_root: str | None = None, persist: bool = True,
             bound: dict[str, DataFrame] | None = None, written: list[int] | None = None) -> RunResult:
    """Check, bind, transform and write a whole document.

    Sinks run in order and the first failure stops the run; earlier writes
    stay. A table feeding several sink writes is persisted (memory spilling
    to disk) so its source is scanned and parsed once, and released as soon
    as its last sink is written, so at most the tables still needed are
    held; ``persist=False`` turns this off. The rows of each finished sink
    are added to ``written``, which so tells how far a failed run came.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    sink_root = sink_root if sink_root is not None else source_root
    doc = checked(config, steps, source_root, sink_root, bound)
    try:
        check_overwrites(doc, source_root, sink_root, (f for table in (bound or {}).values() for f in table.inputFiles()))
    except ConfigError as fault:
        raise fault.as_engine_error() from fault
    tables = build_tables(spark, doc, steps=steps, run_ts=run_ts, source_root=source_root,
                          sink_root=sink_root, bound=bound)
    remaining = Counter()
    for sink in doc["sinks"]:
        paths = sink["paths"]
        remaining[sink["input"]] += 1 if isinstance(paths, str) else len(paths)
    held: dict[str, DataFrame] = {}
    try:
        if persist:
            for name, n in remaining.items():
                if n > 1 and name in tables:
                    tables[name] = tables[name].persist(StorageLevel.MEMORY_AND_DISK)
                    held[name] = tables[name]
        for sink in doc["sinks"]:
            counts = write_sinks(tables, [sink], sink_root)
            if written is not None:
                written += counts
            name = sink["input"]
            paths = sink["paths"]
            remaining[name] -= 1 if isinstance(paths, str) else len(paths)
            if remaining[name] <= 0 and name in held:
                held.pop(name).unpersist()
    finally:
        for df in held.values():
            df.unpersist()
    return RunResult(run_ts=run_ts, tables=tables)
