"""rowgate: configuration-driven ingestion and data-quality routing on Spark.

A flow declares named file sources, a list of steps and a list of sinks. Each
source is bound to a lazy DataFrame, each step is a DataFrame-to-DataFrame
function made of built-in Spark expressions, and each sink writes the
accepted (``ok``), rejected (``ko``) or complete (``all``) rows of a table.

The operators are usable on their own, without any configuration document:

>>> from rowgate import validate_fields, add_fields, route
>>> checked = validate_fields(df, [{"field": "office", "validations": ["notEmpty"]}])
>>> ok = route(checked, "ok")
"""

from rowgate.errors import (
    ERROR_DURING_VALIDATION,
    ERROR_PROCESSING_SINK,
    ERROR_READING_SOURCES,
    ERROR_WRITING_PATH,
    INVALID_CONFIGURATION,
    UNKNOWN_FUNCTION,
    UNKNOWN_STEP_INPUT,
    UNKNOWN_STEP_TYPE,
    UNKNOWN_VALIDATION_RULE,
)
from rowgate.operators.add_fields import add_fields
from rowgate.operators.route import route
from rowgate.operators.sink import write_sink, write_sinks
from rowgate.operators.validate import ERROR_COLUMN, validate_fields
from rowgate.plans.config import check_config
from rowgate.plans.flow import build_tables, run_flow
from rowgate.sources.reader import read_source, read_sources
from rowgate.sources.schema import schema_from_fields

__all__ = [
    "ERROR_COLUMN",
    "ERROR_DURING_VALIDATION",
    "ERROR_PROCESSING_SINK",
    "ERROR_READING_SOURCES",
    "ERROR_WRITING_PATH",
    "INVALID_CONFIGURATION",
    "UNKNOWN_FUNCTION",
    "UNKNOWN_STEP_INPUT",
    "UNKNOWN_STEP_TYPE",
    "UNKNOWN_VALIDATION_RULE",
    "add_fields",
    "build_tables",
    "check_config",
    "read_source",
    "read_sources",
    "route",
    "run_flow",
    "schema_from_fields",
    "write_sink",
    "write_sinks",
]
