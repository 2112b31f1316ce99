"""Check a flow document before anything is read or written.

The checks run in a fixed order and the first fault wins:

1. the document is a JSON object (``Invalid configuration``);
2. sources: each has ``name``, ``format`` and ``paths``; ``schema`` is absent or
   a list of ``{field, type}`` with one of the twelve type names in any case;
   no name twice (``Error reading sources``);
3. steps, in order: a known ``type`` (``Unknown transformation rule``); an
   ``input`` naming a source or one earlier step (``Unknown transformation
   input``, also where two earlier steps have that name); known rules (``Unknown validation rule``); known functions
   (``Unknown function``);
4. sinks: type ``ok``, ``ko`` or ``all``, a known input, paths given, and no
   overwrite onto or inside a source path (``Error processing sink``).

Paths are not checked for existence; a string counts as one path; empty lists
are valid.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from urllib.parse import unquote

from rowgate.errors import (
    ERROR_PROCESSING_SINK,
    ERROR_READING_SOURCES,
    INVALID_CONFIGURATION,
    UNKNOWN_FUNCTION,
    UNKNOWN_STEP_INPUT,
    UNKNOWN_STEP_TYPE,
    UNKNOWN_VALIDATION_RULE,
    ConfigError,
)
from rowgate.functions.fields import FUNCTIONS
from rowgate.functions.rules import RULES
from rowgate.sources.schema import TYPE_NAMES
from rowgate.workspace import normalize, resolve

BUILTIN_STEPS = ("validate_fields", "add_fields")
SINK_TYPES = ("ok", "ko", "all")


def parse(body: object) -> dict:
    """A document from its JSON text or an already parsed object."""
    if isinstance(body, (str, bytes)):
        try:
            body = json.loads(body)
        except ValueError as e:
            raise ConfigError(INVALID_CONFIGURATION, f"not JSON: {e}") from e
    if not isinstance(body, dict):
        raise ConfigError(INVALID_CONFIGURATION, "the document is not a JSON object")
    return body


def _as_list(value: object, what: str, phrase: str) -> list:
    if value is None:
        raise ConfigError(phrase, f"missing {what}")
    if not isinstance(value, list):
        raise ConfigError(phrase, f"{what} must be a list")
    return value


def _paths(value: object) -> list | None:
    if isinstance(value, str):
        return [value]
    if isinstance(value, list) and all(isinstance(p, str) for p in value):
        return value
    return None


def _check_sources(doc: dict) -> list[dict]:
    sources = _as_list(doc.get("sources"), "sources", ERROR_READING_SOURCES)
    seen = set()
    for i, s in enumerate(sources):
        if not isinstance(s, dict):
            raise ConfigError(ERROR_READING_SOURCES, f"source {i} is not an object")
        for key in ("name", "format", "paths"):
            if key not in s or s[key] is None:
                raise ConfigError(ERROR_READING_SOURCES, f"source {i} has no {key!r}")
        if not isinstance(s["name"], str) or not isinstance(s["format"], str):
            raise ConfigError(ERROR_READING_SOURCES, f"source {i} needs a text name and format")
        if _paths(s["paths"]) is None:
            raise ConfigError(ERROR_READING_SOURCES, f"source {s['name']!r} has bad paths")
        schema = s.get("schema")
        if schema is not None:
            if not isinstance(schema, list):
                raise ConfigError(ERROR_READING_SOURCES, f"schema of {s['name']!r} is not a list")
            for entry in schema:
                if not isinstance(entry, dict) or "field" not in entry or "type" not in entry:
                    raise ConfigError(ERROR_READING_SOURCES, f"schema entry of {s['name']!r} needs field and type")
                t = entry["type"]
                if not isinstance(t, str) or t.upper() not in TYPE_NAMES:
                    raise ConfigError(ERROR_READING_SOURCES, f"unknown type {t!r} for field {entry['field']!r}")
        if s["name"] in seen:
            raise ConfigError(ERROR_READING_SOURCES, f"source name {s['name']!r} given twice")
        seen.add(s["name"])
    return sources


def _check_steps(doc: dict, source_names: set, step_types: Iterable[str]) -> list[str]:
    steps = _as_list(doc.get("transformations"), "transformations", UNKNOWN_STEP_TYPE)
    known_types = set(step_types)
    step_names: list[str] = []
    for i, step in enumerate(steps):
        if not isinstance(step, dict):
            raise ConfigError(UNKNOWN_STEP_TYPE, f"step {i} is not an object", ValueError)
        stype = step.get("type")
        if not isinstance(stype, str) or stype not in known_types:
            raise ConfigError(UNKNOWN_STEP_TYPE, f"{stype}", ValueError)
        src = step.get("input")
        if not isinstance(src, str) or (src not in source_names and step_names.count(src) != 1):
            raise ConfigError(UNKNOWN_STEP_INPUT, f"{src}", ValueError)
        params = step.get("params") or {}
        if not isinstance(params, dict):
            raise ConfigError(UNKNOWN_STEP_TYPE, f"params of step {i} is not an object", ValueError)
        if stype == "validate_fields":
            for v in params.get("validations") or []:
                rules = v.get("validations") if isinstance(v, dict) else None
                if not isinstance(v, dict) or "field" not in v or not isinstance(rules, list):
                    raise ConfigError(UNKNOWN_VALIDATION_RULE, f"bad validation entry {v!r}")
                for r in rules:
                    if not isinstance(r, str) or r not in RULES:
                        raise ConfigError(UNKNOWN_VALIDATION_RULE, f"{r}")
        elif stype == "add_fields":
            for f in params.get("addFields") or []:
                fn = f.get("function") if isinstance(f, dict) else None
                if not isinstance(f, dict) or "name" not in f or not isinstance(fn, str) or fn not in FUNCTIONS:
                    raise ConfigError(UNKNOWN_FUNCTION, f"{fn}", ValueError)
        if isinstance(step.get("name"), str):
            step_names.append(step["name"])
    return step_names


def _inside(path: str, folder: str) -> bool:
    return path == folder or path.startswith(folder.rstrip("/") + "/")


_GLOB = set("*?[{")


def _protected(path: str) -> str:
    """The folder a source path reads from: a pattern protects its fixed prefix."""
    parts = path.split("/")
    for i, part in enumerate(parts):
        if _GLOB & set(part):
            return "/".join(parts[:i]) or "/"
    return path


def _check_sinks(doc: dict, sources: list[dict], step_names: list[str],
                 source_root: str | None, sink_root: str | None) -> None:
    sinks = _as_list(doc.get("sinks"), "sinks", ERROR_PROCESSING_SINK)
    known = {s["name"] for s in sources} | set(step_names)
    source_paths = [_protected(normalize(resolve(source_root, p))) for s in sources for p in _paths(s["paths"])]
    for i, sink in enumerate(sinks):
        if not isinstance(sink, dict):
            raise ConfigError(ERROR_PROCESSING_SINK, f"sink {i} is not an object")
        label = f"'{sink.get('name', 'unknown')}'"
        if sink.get("type") not in SINK_TYPES:
            raise ConfigError(ERROR_PROCESSING_SINK, f"{label}: sink type must be 'ok', 'ko' or 'all'")
        if sink.get("input") not in known:
            raise ConfigError(ERROR_PROCESSING_SINK, f"{label}: input {sink.get('input')!r} is unknown or names several steps")
        paths = _paths(sink.get("paths"))
        if paths is None:
            raise ConfigError(ERROR_PROCESSING_SINK, f"{label}: no paths")
        mode = sink.get("saveMode") or "OVERWRITE"
        if isinstance(mode, str) and mode.lower().startswith("overwrite"):
            for p in paths:
                target = normalize(resolve(sink_root, p))
                if any(_inside(target, sp) for sp in source_paths):
                    raise ConfigError(ERROR_PROCESSING_SINK, f"{label}: overwrite of source path {p!r}")


def check_overwrites(doc: dict, source_root: str | None, sink_root: str | None, read_files: Iterable[str] = ()) -> None:
    """Refuse to overwrite a folder that is, holds or lies in the path of a source: the write would delete the input.

    ``read_files`` are further files that the run reads; no overwritten folder may hold them.
    """
    files = {normalize(unquote(f)) for f in read_files}
    sources = [_protected(normalize(resolve(source_root, p))) for s in doc["sources"] for p in _paths(s["paths"])]
    for sink in doc["sinks"]:
        if str(sink.get("saveMode") or "OVERWRITE").lower().startswith("overwrite"):
            for p in _paths(sink["paths"]):
                target = normalize(resolve(sink_root, p))
                if any(_inside(target, s) or _inside(s, target) for s in sources) or any(_inside(f, target) for f in files):
                    raise ConfigError(ERROR_PROCESSING_SINK, f"'{sink.get('name', 'unknown')}': overwriting {p!r} would delete a source")


def check_config(body: object, step_types: Iterable[str] | None = None,
                 source_root: str | None = None, sink_root: str | None = None,
                 bound_names: Iterable[str] = ()) -> dict:
    """Return the parsed document, or raise ``ConfigError`` naming the first fault.

    ``bound_names`` are tables the caller binds itself; steps and sinks may
    name them like sources.
    """
    doc = parse(body)
    types = set(BUILTIN_STEPS) | set(step_types or ())
    sources = _check_sources(doc)
    names = {s["name"] for s in sources}
    bound = set(bound_names)
    if names & bound:
        raise ConfigError(ERROR_READING_SOURCES, f"source names {sorted(names & bound)} given twice")
    step_names = _check_steps(doc, names | bound, types)
    clear = [n for n in step_names if step_names.count(n) == 1]
    _check_sinks(doc, sources, clear + sorted(bound), source_root,
                 sink_root if sink_root is not None else source_root)
    return doc


def first_fault(body: object, step_types: Iterable[str] | None = None) -> str | None:
    """The phrase of the first fault of a document, or None when it is valid."""
    try:
        check_config(body, step_types)
    except ConfigError as e:
        return e.phrase
    return None

