"""Split a labelled table into the rows a sink takes.

* ``ok``: rows whose ``validation_errors`` is exactly ``[]``, without that column;
* ``ko``: rows whose ``validation_errors`` is any other non-NULL text, column kept;
* ``all``: every row and column.

Routing looks only at the column, so a table read back from an earlier ``ko``
output routes again. A NULL label reaches neither ``ok`` nor ``ko``. A table
that was never validated sends every row to ``ok`` and none to ``ko``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.operators.validate import ERROR_COLUMN

SINK_TYPES = ("ok", "ko", "all")


def route(df: DataFrame, kind: str) -> DataFrame:
    if kind not in SINK_TYPES:
        raise ValueError(f"No rows are defined for {kind!r}; known are {', '.join(SINK_TYPES)}")
    if kind == "all":
        return df
    if ERROR_COLUMN not in df.columns:
        return df if kind == "ok" else df.limit(0)
    errors = F.col(ERROR_COLUMN)
    if kind == "ok":
        return df.filter(errors == F.lit("[]")).drop(ERROR_COLUMN)
    return df.filter(errors != F.lit("[]"))
