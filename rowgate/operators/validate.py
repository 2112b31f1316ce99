"""Label each row with the validation rules it breaks.

``validate_fields`` adds (or replaces, in its place) one string column,
``validation_errors``: the messages of the broken rules in declaration order,
joined by ``', '`` inside square brackets, or ``[]`` when none. Every rule is
checked; none stops the others; no row is dropped. A ``(field, rule)`` pair
listed twice reports once, at its first place.

The whole check is a single projection of ``when`` expressions under
``concat_ws``, which stays inside whole-stage code generation and needs no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.errors import ERROR_DURING_VALIDATION
from rowgate.functions.rules import render, rule

ERROR_COLUMN = "validation_errors"


def rule_pairs(validations: list[dict] | None) -> list[tuple[str, str]]:
    """``[(field, rule), ...]`` in declaration order, each pair once."""
    pairs: list[tuple[str, str]] = []
    for entry in validations or []:
        field = entry["field"]
        for name in entry.get("validations") or []:
            rule(name)
            if (field, name) not in pairs:
                pairs.append((field, name))
    return pairs


def rule_flags(df: DataFrame, pairs: list[tuple[str, str]]) -> list[tuple[str, Column]]:
    """For each pair, its message and the boolean column that flags a broken row."""
    fields = list(dict.fromkeys(field for field, _ in pairs))
    types = dict(zip(fields, (f.dataType for f in df.select(*[F.col(f) for f in fields]).schema.fields))) \
        if fields else {}
    out = []
    for field, name in pairs:
        predicate, template = rule(name)
        out.append((template.format(field=field), predicate(F.col(field), types[field])))
    return out


def errors_column(df: DataFrame, validations: list[dict] | None) -> Column:
    flags = rule_flags(df, rule_pairs(validations))
    return render([F.when(flag, F.lit(msg)) for msg, flag in flags])


def validate_fields(df: DataFrame, validations: list[dict] | None) -> DataFrame:
    """Add ``validation_errors`` for ``[{field, validations: [rule, ...]}, ...]``.

    Fields resolve like ``col``, so ``a.b`` is field ``b`` of struct ``a``
    (NULL when ``a`` is NULL); messages use the name as written. Unknown rules,
    missing fields and rules a type cannot take raise
    ``RuntimeError('Error during validation: ...')``.
    """
    try:
        return df.withColumn(ERROR_COLUMN, errors_column(df, validations))
    except Exception as e:
        raise RuntimeError(f"{ERROR_DURING_VALIDATION}: {e}") from e


def apply(df: DataFrame, params: dict) -> DataFrame:
    """The ``validate_fields`` step: ``params = {validations: [...]}``."""
    return validate_fields(df, (params or {}).get("validations", []))
