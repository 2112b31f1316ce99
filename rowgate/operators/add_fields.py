"""Add computed columns, in order; an existing name is replaced in its place."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from rowgate.functions.fields import field_function


def add_fields(df: DataFrame, fields: list[dict] | None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Add ``[{name, function}, ...]``; ``run_ts`` fixes the instant of ``current_timestamp``.

    An unknown function raises ``ValueError('Unknown function: ...')``.
    """
    columns = {}
    for entry in fields or []:
        columns[entry["name"]] = field_function(entry["function"])(run_ts)
    return df.withColumns(columns) if columns else df


def apply(df: DataFrame, params: dict, run_ts: dt.datetime | None = None) -> DataFrame:
    """The ``add_fields`` step: ``params = {addFields: [...]}``."""
    return add_fields(df, (params or {}).get("addFields", []), run_ts)
