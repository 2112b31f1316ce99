import pytest
from pyspark.sql import types as T

from rowgate.sources.schema import TYPE_NAMES, schema_from_fields


def test_twelve_names_eleven_types():
    assert len(TYPE_NAMES) == 12
    assert len({t.simpleString() for t in TYPE_NAMES.values()}) == 11


def test_names_in_any_case_and_int_aliases():
    s = schema_from_fields([
        {"field": "a", "type": "int"}, {"field": "b", "type": "Integer"}, {"field": "c", "type": "long"},
        {"field": "d", "type": "BYTE"}, {"field": "e", "type": "short"}, {"field": "f", "type": "binary"},
    ])
    assert [f.dataType for f in s.fields] == [
        T.IntegerType(), T.IntegerType(), T.LongType(), T.ByteType(), T.ShortType(), T.BinaryType()
    ]
    assert all(f.nullable for f in s.fields)


def test_declared_order_kept():
    s = schema_from_fields([{"field": n, "type": "STRING"} for n in ["z", "a", "m"]])
    assert s.names == ["z", "a", "m"]


@pytest.mark.parametrize("fields", [
    [{"field": "a"}],
    [{"type": "STRING"}],
    [{"field": "a", "type": "VARCHAR"}],
    [{"field": "a", "type": "DECIMAL"}],
    "name STRING",
])
def test_bad_schema_refused(fields):
    with pytest.raises(ValueError, match="Error in schema conversion"):
        schema_from_fields(fields)
