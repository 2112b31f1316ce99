"""Stages of the corpus pipeline over documents made up for the tests."""

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(k, x, None, "made up", len(x or "")) for k, x in rows], SCHEMA).repartition(3)


def test_texts_stay_when_no_language_is_labelled(spark):
    docs = documents(spark, enumerate(["some words", "été", "слово 1", "12 - 34!", "", None]))
    kept = pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((x.doc_id, x.lang) for x in kept) == [(0, None), (1, None), (2, None)]


def test_rows_with_missing_or_repeated_ids_are_judged_for_themselves(spark, tmp):
    passage, other, third = (" ".join(f"{x}{k}" for k in range(40)) for x in "abc")
    docs = documents(spark, [(None, passage), (None, passage), (5, other), (5, other), (7, third), (7, passage), (None, None)])
    kept = pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((x.doc_id or 0, x.text or "") for x in kept) == [(0, ""), (5, other), (7, passage), (7, third)]

    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp}/benchmark.parquet")
    kept = pipeline.drop_benchmark_documents(spark, docs, tmp).collect()
    assert sorted((x.doc_id or 0, x.text or "") for x in kept) == [(0, ""), (5, other), (5, other), (7, third)]


def test_last_stages_redact_and_pack(spark):
    docs = documents(spark, [(1, "mail a.b@mail.example.com now"), (2, "no data"), (2, ""), (None, None)])
    clean = pipeline.redact_personal_data(spark, docs, "")
    assert clean.columns == pipeline.COLUMNS
    assert sorted((x.doc_id or 0, x.text or "", x.n_chars or 0) for x in clean.collect()) == [(0, "", 0), (1, "mail <email> now", 16), (2, "", 0), (2, "no data", 7)]
    pieces = pipeline.pack_sequences(spark, clean, "").collect()
    assert len(pieces) == 4 and sorted(x.offset for x in pieces)[0] == 0
    assert max(x.offset + x.length for x in pieces) == sum(x.doc_tokens for x in pieces) == sum(len(x.ids) // 4 for x in pieces)


def test_every_stage_takes_an_empty_table(spark, tmp):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp}/benchmark.parquet")
    nothing = documents(spark, [(1, "a")]).limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, nothing, tmp).count() == 0
