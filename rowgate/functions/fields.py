"""Functions an ``add_fields`` step can name.

``current_timestamp`` stamps rows with the processing time. Within a run the
instant is fixed once, so every row and every output of the run carries the
same value however many times the plan is executed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowgate.errors import UNKNOWN_FUNCTION


def current_timestamp(run_ts: dt.datetime | None = None) -> Column:
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(run_ts).cast("timestamp")


# Function names a configuration may use.
FUNCTIONS = {"current_timestamp": current_timestamp}


def field_function(name: object):
    """Look up a function by its exact name (case counts)."""
    if not isinstance(name, str) or name not in FUNCTIONS:
        raise ValueError(f"{UNKNOWN_FUNCTION}: {name}")
    return FUNCTIONS[name]
