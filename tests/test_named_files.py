"""Some files of a folder are read by binding the folder."""

import re

import pytest
from pyspark.sql import functions as F

from rowgate.jobs import common
from rowgate.sources.landing import LANDED_NAME


def _files(spark, tables):
    return common.table(spark, tables, "landing_files").filter("file_id % 2 = 0")


def test_named_files_are_bound_by_folder(spark, small_tables, monkeypatch):
    bound = []

    def notes(session, source, *args, _read=common.read_source):
        bound.extend(source["paths"])
        return _read(session, source, *args)

    monkeypatch.setattr(common, "read_source", notes)
    files = _files(spark, small_tables)
    rows = common.person_rows(spark, small_tables, files, whole_folders=False)
    every = common.person_rows(spark, small_tables)
    wanted = {row.file_name for row in files.collect()}
    count = lambda df: {re.search(LANDED_NAME, r.file_path)[0]: r["count"] for r in df.groupBy("file_path").count().collect()}
    assert count(rows) == {name: n for name, n in count(every).items() if name in wanted}
    assert bound and not [path for path in bound if path.endswith(".json")]


def test_a_missing_file_is_an_error(spark, small_tables):
    files = _files(spark, small_tables).withColumn("file_name", F.concat("file_name", F.lit("-gone")))
    with pytest.raises(FileNotFoundError, match="landed files are missing"):
        common.person_rows(spark, small_tables, files, whole_folders=False)
