"""Declared schemas: an ordered list of ``{field, type}`` entries.

Twelve type names are accepted, in any case; ``INT`` and ``INTEGER`` name the
same type. Every declared field is nullable. Nested types cannot be declared,
but reach a table through inference or a self-describing format.
"""

from __future__ import annotations

from pyspark.sql import types as T

from rowgate.errors import ERROR_SCHEMA_CONVERSION

# The declarable type names and the Spark type each one means.
TYPE_NAMES: dict[str, T.DataType] = {
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampType(),
    "FLOAT": T.FloatType(),
    "INT": T.IntegerType(),
    "INTEGER": T.IntegerType(),
    "BOOLEAN": T.BooleanType(),
    "BINARY": T.BinaryType(),
    "SHORT": T.ShortType(),
    "BYTE": T.ByteType(),
    "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(),
    "LONG": T.LongType(),
}


def type_for(name: object) -> T.DataType:
    """The Spark type of a declared type name, in any case."""
    if not isinstance(name, str) or name.upper() not in TYPE_NAMES:
        raise ValueError(f"{ERROR_SCHEMA_CONVERSION}: unknown type {name!r}")
    return TYPE_NAMES[name.upper()]


def schema_from_fields(fields: list[dict]) -> T.StructType:
    """Build a ``StructType`` from ``[{field, type}, ...]``, keeping the declared order.

    A field without a name or a type, or with a type outside the twelve names,
    is refused and named in the error.
    """
    if not isinstance(fields, list):
        raise ValueError(f"{ERROR_SCHEMA_CONVERSION}: schema must be a list")
    out = []
    for i, entry in enumerate(fields):
        if not isinstance(entry, dict) or "field" not in entry or "type" not in entry:
            raise ValueError(f"{ERROR_SCHEMA_CONVERSION}: entry {i} needs 'field' and 'type'")
        name = entry["field"]
        if not isinstance(name, str) or not name:
            raise ValueError(f"{ERROR_SCHEMA_CONVERSION}: entry {i} has no field name")
        out.append(T.StructField(name, type_for(entry["type"]), True))
    return T.StructType(out)

