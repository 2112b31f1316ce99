import datetime as dt
import os

import pytest

from fixtures import BROKEN, READABLE, expected
from rowgate import  run_flow

ROWS = expected(READABLE, BROKEN)
RULES = {"validations": [{"field": "age", "validations": ["notNull"]}, {"field": "office", "validations": ["notEmpty"]}]}


def step(kind, source, name=None, **params):
    return {"name": name or kind, "type": kind, "input": source, "params": params}


def stamp(source, column, name=None):
    return step("add_fields", source, name, addFields=[{"name": column, "function": "current_timestamp"}])


def people(df):
    return sorted((tuple(r) for r in df.select("name", "age", "office").collect()), key=repr)


@pytest.mark.parametrize("mode", ["OVERWRITE", "APPEND"])
def test_files_of_a_callers_table_are_not_overwritten(spark, tmp, mode):
    where = os.path.join(tmp, "kept rows")
    spark.range(3).write.parquet(os.path.join(where, "part=1"))
    sink = {"input": "mine", "name": "out", "type": "all", "paths": [where], "format": "parquet", "saveMode": mode}
    doc = {"sources": [], "transformations": [], "sinks": [sink]}
    bound = {"mine": spark.read.parquet(os.path.join(where, "part=1"))}
    if mode == "APPEND":
        assert run_flow(spark, doc, bound=bound).tables["mine"].count() == 3
    else:
        with pytest.raises(Exception, match="Error processing sink"):
            run_flow(spark, doc, bound=bound)
        assert spark.read.parquet(os.path.join(where, "part=1")).count() == 3
