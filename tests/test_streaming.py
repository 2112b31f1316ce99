import os

from conftest import write_lines
from fixtures import BROKEN, READABLE, accepted, expected, lines
from rowgate.jobs.common import PERSON_FIELDS
from rowgate.streaming.ingest_stream import few_listing_tasks, start_ingest_stream

STANDARD = [{"field": "office", "validations": ["notEmpty"]}, {"field": "age", "validations": ["notNull"]}]
STAMP = [{"name": "dt", "function": "current_timestamp"}]


def test_restart_resumes_without_rereading(spark, tmp):
    inbox = os.path.join(tmp, "landing")
    source = {"name": "p", "format": "json", "schema": PERSON_FIELDS,
              "paths": [os.path.join(inbox, "{hq_people,branch_people}", "*", "*")]}
    ok, ko, chk = (os.path.join(tmp, n) for n in ("ok", "ko", "chk"))

    def run():
        q = start_ingest_stream(spark, source, STANDARD, STAMP, ok, ko, chk, max_files_per_trigger=1,
                                available_now=True)
        q.awaitTermination()

    write_lines(os.path.join(inbox, "hq_people", "ingest_date=2026-01-01", "a.json"), lines(READABLE))
    write_lines(os.path.join(inbox, "branch_people", "ingest_date=2026-01-01", "b.json"), lines(READABLE[:1]))
    run()
    write_lines(os.path.join(inbox, "hq_people", "ingest_date=2026-01-02", "c.json"), lines(BROKEN))
    run()
    run()
    oks = spark.read.option("header", True).schema("name string, age int, office string, source_name string, dt timestamp").csv(ok)
    kos = spark.read.schema("name string, age int, office string, validation_errors string, source_name string").json(ko)
    whole = expected(READABLE, READABLE[:1], BROKEN)
    assert (oks.count(), kos.count()) == (len(accepted(whole)), len(whole) - len(accepted(whole)))
    assert {r.source_name for r in oks.collect()} == {"hq_people", "branch_people"}
    assert oks.select("batch").distinct().count() == 3


def test_a_replayed_batch_does_not_duplicate_rows(spark, tmp):
    from rowgate.streaming.ingest_stream import batch_writer

    ok, ko = os.path.join(tmp, "ok"), os.path.join(tmp, "ko")
    write = batch_writer(STANDARD, STAMP, ok, ko, "parquet", "parquet")
    first = spark.createDataFrame([("a", 1, "x"), ("b", None, "y"), ("c", 2, "")], "name string, age int, office string")
    second = spark.createDataFrame([("d", 3, "z")], "name string, age int, office string")
    write(first, 0)
    write(second, 1)
    write(first, 0)
    assert spark.read.parquet(ok).count() == 2 and spark.read.parquet(ko).count() == 2
    assert sorted(r.batch for r in spark.read.parquet(ok).collect()) == [0, 1]


def test_new_files_are_looked_up_in_few_tasks(spark, tmp):
    most = 4 * spark.sparkContext.defaultParallelism
    for k in range(max(most, 32) + 1):  # up to 32 paths Spark starts no tasks
        write_lines(os.path.join(tmp, "landing", "hq_people", "ingest_date=2026-01-01", f"{k}.json"), lines(READABLE[:1]))
    source = {"name": "p", "format": "json", "schema": PERSON_FIELDS, "paths": [os.path.join(tmp, "landing", "hq_people", "*")]}
    ok, ko, chk = (os.path.join(tmp, n) for n in ("ok", "ko", "chk"))
    with few_listing_tasks(spark):
        query = start_ingest_stream(spark, source, STANDARD, STAMP, ok, ko, chk, ok_format="parquet", ko_format="parquet", available_now=True)
        query.awaitTermination()
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == "10000"
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup(str(query.runId)) for s in status.getJobInfo(j).stageIds]
    assert 0 < max(s.numTasks for s in stages if s) <= most
