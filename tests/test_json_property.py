"""JSON Lines reads agree with a small model of their semantics on generated lines."""

import json
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import write_lines
from rowgate import read_source
from rowgate.jobs.common import PERSON_FIELDS

# Made-up values: text, numbers inside and outside 32 bits, booleans, nulls.
VALUE = st.one_of(st.none(), st.booleans(), st.text(alphabet=list("ab é\"\\"), max_size=4),
                  st.integers(-2**40, 2**40))
KEY = st.sampled_from(["name", "age", "office", "Name", "AGE", "other"])
OBJECT = st.dictionaries(KEY, VALUE, max_size=4)
LINE = st.tuples(OBJECT, st.sampled_from(["", "cut", "tail", "blank", "number"]), st.integers(0, 30))


def render(obj, how, cut):
    text = json.dumps(obj, ensure_ascii=bool(cut % 2))
    if how == "cut" and len(text) > 1:
        return text[: 1 + cut % (len(text) - 1)]
    if how == "tail":
        return text + " tail"
    if how == "blank":
        return " " * (cut % 3)
    if how == "number":
        return str(cut)
    return text


def model(line):
    """(kind, row): kind is 'blank', 'bad' or 'good'."""
    if line.strip(" \t\r\n") == "":
        return "blank", None
    try:
        value, _ = json.JSONDecoder().raw_decode(line.lstrip())
    except ValueError:
        return "bad", (None, None, None)
    if not isinstance(value, dict):
        return "bad", (None, None, None)

    def text(v):
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v)
    age = value.get("age")
    good = age is None or (isinstance(age, int) and not isinstance(age, bool) and -2**31 <= age < 2**31)
    return ("good" if good else "bad"), (text(value.get("name")), age if good else None, text(value.get("office")))


@settings(max_examples=12, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=10))
def test_json_reads_match_the_model(spark, tmp_path_factory, specs):
    folder = str(tmp_path_factory.mktemp("jsonprop"))
    lines = [render(*s) for s in specs]
    path = write_lines(os.path.join(folder, "f.json"), lines)
    source = {"name": "p", "format": "JSON", "paths": [path], "schema": PERSON_FIELDS}
    kinds = [model(line) for line in lines]
    permissive = sorted((tuple(r) for r in read_source(spark, source).collect()), key=repr)
    assert permissive == sorted((row for kind, row in kinds if kind != "blank"), key=repr)
    dropping = read_source(spark, {**source, "options": {"mode": "DROPMALFORMED"}})
    assert sorted((tuple(r) for r in dropping.collect()), key=repr) == sorted(
        (row for kind, row in kinds if kind == "good"), key=repr)
    assert dropping.select("name").count() == sum(1 for kind, _ in kinds if kind == "good")
