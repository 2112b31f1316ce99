"""Validation rules as a predicate and a fixed message.

``notNull`` fails on NULL. ``notEmpty`` fails on a string equal to ``''``
exactly or on zero-byte binary; NULL, white space and padded text pass, and
numbers, booleans, dates and timestamps are never empty. Struct, array and
map fields cannot be empty-checked.

Predicates depend only on the field's type, never on the session's ANSI
setting: comparing a number with ``''`` would fail under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate.errors import UNKNOWN_VALIDATION_RULE

_NESTED = (T.StructType, T.ArrayType, T.MapType)


def not_null(column: Column, data_type: T.DataType) -> Column:
    return column.isNull()


def not_empty(column: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.StringType, T.CharType, T.VarcharType)):
        return column == F.lit("")
    if isinstance(data_type, T.BinaryType):
        return F.octet_length(column) == F.lit(0)
    if isinstance(data_type, _NESTED):
        raise TypeError(f"notEmpty is not defined for {data_type.simpleString()}")
    return F.lit(False)


# Rule names, the predicate that flags a row, and the message template.
RULES: dict[str, tuple[Callable[[Column, T.DataType], Column], str]] = {
    "notEmpty": (not_empty, "notEmpty: {field} must not be empty"),
    "notNull": (not_null, "notNull: {field} must not be null"),
}


def rule(name: object) -> tuple[Callable[[Column, T.DataType], Column], str]:
    """Look up a rule by its exact name (case counts)."""
    if not isinstance(name, str) or name not in RULES:
        raise ValueError(f"{UNKNOWN_VALIDATION_RULE}: {name}")
    return RULES[name]


def message(rule_name: str, field: str) -> str:
    return RULES[rule_name][1].format(field=field)


def render(messages: list[Column]) -> Column:
    """``[m1, m2]`` from columns that are a message or NULL; ``[]`` when all are NULL."""
    if not messages:
        return F.lit("[]")
    return F.concat(F.lit("["), F.concat_ws(", ", *messages), F.lit("]"))
