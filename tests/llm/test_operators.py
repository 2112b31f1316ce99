"""The corpus operators against brute-force versions, over small texts made up for the tests."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowgate.llm import near_duplicates as joins
from rowgate.llm import language, neighbours, scoring
from rowgate.llm.decontamination import find_contamination
from rowgate.llm.language import fit_language_model, label_languages
from rowgate.llm.neighbours import nearest
from rowgate.llm.packing import pack
from rowgate.llm.personal_data import find_personal_data, redact
from rowgate.llm.preferences import preference_examples
from rowgate.llm.repeated_spans import remove_repeated_spans
from rowgate.llm.repeats import mark_repeated
from rowgate.llm.tokens import count_tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sentence(seed, n):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


BASE = sentence(1, 200)
#: Copies, near copies, one shared passage, short, empty, null and long texts; the last two rows are equal.
TEXTS = [BASE, BASE, BASE.replace(BASE[300:310], "xx yy", 1), BASE.upper(), sentence(2, 90) + " " + BASE[:400], sentence(3, 60) + " " + BASE[:400],
         "one two", "One  TWO", "three", "", None, " \t\n", sentence(4, 3000), "ends <|endoftext|> here é😀", sentence(5, 40), sentence(5, 40)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, x, "clash") for k, x in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def shingles(text):
    w = words(text)
    return {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


@pytest.mark.parametrize(("part_size", "hot_share"), [(4000, 0.001), (2, 0.15)])
def test_near_duplicates_equal_all_pairs(docs, empty, monkeypatch, part_size, hot_share):
    monkeypatch.setattr(joins, "PART_SIZE", part_size)
    monkeypatch.setattr(joins, "HOT_SHARE", hot_share)
    sets = [shingles(x) for x in TEXTS]
    group = list(range(len(TEXTS)))
    for a in range(len(TEXTS)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if x == old else x for x in group]
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in joins.near_duplicates(docs).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in range(len(TEXTS))}
    if part_size == 2:
        assert joins.near_duplicates(empty).count() == 0


def test_near_duplicates_link_short_near_copies(spark):
    texts = [sentence(1000 * n + k, n) for k in range(100) for n in (7, 8)]
    texts += [f"{x} more" for x in texts]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [shingles(x) for x in texts]
    assert all(4 * len(sets[k] & sets[k + 200]) >= 3 * len(sets[k] | sets[k + 200]) for k in range(200))
    assert {x.doc_id: x.component_id for x in joins.near_duplicates(rows).collect()} == {k: k % 200 for k in range(400)}


@pytest.mark.parametrize("hot_share", [0.001, 0.2, 1])
def test_an_id_with_several_texts_joins_their_groups(spark, monkeypatch, hot_share):
    monkeypatch.setattr(joins, "HOT_SHARE", hot_share)
    a, b, c, d, e = (sentence(k, 40) for k in range(5))
    rows = [(1, a), (2, a), (3, b), (4, b), (2, b), (5, c), (6, c), (6, d), (7, d), (8, e), (9, e), (9, e), (None, e), (10, None)]
    got = joins.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    smallest = {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5, 7: 5, 8: 8, 9: 8, 10: 10, None: None}
    assert sorted(map(str, ((x.doc_id, x.component_id) for x in got))) == sorted(map(str, ((k, smallest[k]) for k, _ in rows)))


def test_signature_tree_keeps_every_similar_pair():
    random = np.random.default_rng(3)
    tokens = [np.unique(random.integers(0, 1 << 60, 60, dtype=np.uint64)) for _ in range(40)]
    tokens += [np.unique(np.append(x[: len(x) - 3], random.integers(0, 1 << 60, 3, dtype=np.uint64))) for x in tokens]
    block = joins._Block(np.arange(len(tokens)), [x.tobytes() for x in tokens], 0.75)
    block.link_all(np.zeros(len(tokens), np.int64))
    assert all(block.groups[k] == block.groups[k + 40] for k in range(40))
    assert len(set(block.groups.tolist())) == 40


def test_token_counts_and_packing_equal_the_tokenizer(docs, empty):
    from tokenizers import Tokenizer

    ids = [x.ids for x in Tokenizer.from_file(TOKENIZER).encode_batch([x or "" for x in TEXTS], add_special_tokens=False)]
    counts = {x.doc_id: (x.n_bytes, x.n_tokens) for x in count_tokens(docs, TOKENIZER).collect()}
    assert counts == {k: (len((x or "").encode()), len(ids[k])) for k, x in enumerate(TEXTS)}
    pieces = sorted(pack(docs, TOKENIZER, length=64).collect(), key=lambda x: (x.sequence_id, x.offset))
    at, back = 0, {k: [] for k in range(len(TEXTS))}
    for x in pieces:
        assert (x.sequence_id * 64 + x.offset, len(x.ids)) == (at, 4 * x.length) and x.offset + x.length <= 64
        back[x.doc_id].append((x.start, np.frombuffer(x.ids, "<u4").tolist()))
        at += x.length
    assert {k: [y for _, x in sorted(v) for y in x] for k, v in back.items()} == {k: [*x, 2] for k, x in enumerate(ids)}
    assert count_tokens(empty, TOKENIZER).count() == pack(empty, TOKENIZER).count() == 0


def test_repeated_spans_equal_a_count_of_all_windows(docs, empty):
    plain = [re.findall(r"[^\x20\x09-\x0D]+", x or "") for x in TEXTS]
    seen = Counter(tuple(w[k : k + 35]) for w in plain for k in range(len(w) - 34))
    expected = {}
    for n, w in enumerate(plain):
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        expected[n] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {x.doc_id: (x.n_words, x.n_removed, x.kept) for x in remove_repeated_spans(docs).collect()} == expected
    assert remove_repeated_spans(empty).count() == 0


def test_values_repeat_only_if_all_their_bits_are_equal(spark):
    def values(part):
        high = np.array([int(x) for x in part["text"].to_pylist()], np.uint64)
        return part.select(["id"]), (high << np.uint64(48)) | np.uint64(12345), np.arange(part.num_rows + 1)

    rows = [(k, str(k % 190)) for k in range(200)]
    marked = mark_repeated(spark.createDataFrame(rows, "id long, text string").repartition(3), values, "id long").collect()
    assert {x.id for x in marked if x.repeated} == {*range(10), *range(190, 200)} and len(marked) == 200


def test_contamination_marks_windows_and_short_items(spark, docs, empty):
    passage = " ".join(BASE.split()[20:40])
    items = spark.createDataFrame([(7, passage), (8, "One, two!"), (9, None), (10, ""), (None, passage), (7, passage)], "item_id long, text string")
    got = {x.doc_id: (x.n_hit, x.items, x.contaminated) for x in find_contamination(docs, items).collect()}
    assert got[0] == got[3] == (20, [7], True) and got[6] == got[7] == (2, [8], True) and got[10] == got[14] == (0, [], False)
    assert not find_contamination(docs, items.limit(0)).filter("contaminated").count()
    assert find_contamination(empty, items).count() == 0


def test_personal_data_keeps_certain_spans_and_redacts(spark):
    # addresses and numbers made up for the test
    texts = ["mail a.b@mail.example.com now", "at 10.0.0.256 or 10.0.0.25", "card 4111 1111 1111 1111.", "call +1 (555) 010-9999 é", None, "", "9" * 20000]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).withColumn("clean", redact(F.col("text"), F.col("certain"))).collect()
    found = {x.doc_id: ([(y.kind, y.start, y.end) for y in x.certain], x.clean) for x in rows}
    assert found[0] == ([("email", 5, 25)], "mail <email> now")
    assert found[1] == ([("ip", 17, 26)], "at 10.0.0.256 or <ip>")
    assert found[2][0] == [("card", 5, 24)] and found[3] == ([("phone", 5, 22)], "call <phone> é")
    assert found[4] == ([], None) and found[5] == ([], "") and found[6][0] == []


def test_personal_data_adds_spelt_out_addresses_but_no_prose(spark):
    # addresses made up for the test
    certain = [f"mail user{k}@mail.example.com now" for k in range(300)]
    prose = [f"{k} came from at and. Of course" for k in range(20)]
    spelt = [f"write to user{k} at mail dot example dot com today" for k in range(5, 305)]
    for texts, added in ((certain + prose, 0), (certain + prose + spelt, 300)):
        rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
        assert not any(x.spans for x in rows if "came from" in x.text)
        assert sum(len(x.spans) - len(x.certain) for x in rows) == added


@pytest.mark.parametrize("part_bytes", [scoring.PART_BYTES, 100])
def test_scores_beat_single_words_and_match_their_counts(docs, empty, monkeypatch, part_bytes):
    monkeypatch.setattr(scoring, "PART_BYTES", part_bytes)
    learns = F.col("doc_id") % 5 != 1
    tokens = [[*words(x), "\n"] for x in TEXTS]
    seen = Counter(x for k, w in enumerate(tokens) if k % 5 != 1 for x in w)
    n = sum(seen.values())
    rows = scoring.score_texts(docs, learns).collect()
    for x in rows:
        w = tokens[x.doc_id]
        assert (x.n_tokens, x.n_known, x.train_tokens) == (len(w), sum(seen[y] > 0 for y in w), n)
        assert x.base_score == pytest.approx(sum(math.log10((seen[y] + 1) / (n + len(seen) + 1)) for y in w))
        assert x.score < 0
    assert sum(x.score for x in rows) > sum(x.base_score for x in rows)
    assert scoring.score_texts(empty, learns).count() == 0


def test_language_accuracy_on_held_out_texts(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    mine = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_language_model(docs.filter(~mine), texts_per_language=25)
    rows = label_languages(docs.filter(mine), model).filter("lang is not null").collect()
    assert sum(x.lang == x.lang_pred for x in rows) >= 0.95 * len(rows)
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "12 — 34!")], "doc_id long, text string")
    assert {(x.lang_pred, x.score) for x in label_languages(odd, model).collect()} == {("und", 0.0)}
    assert fit_language_model(docs.limit(0)) is None


def test_language_is_learnt_from_repeated_texts(spark):
    english, french = "the house is on the hill and the river runs below", "la maison est sur la colline et la rivière coule en bas"
    few = spark.createDataFrame([(english, "en"), (french, "fr")] * 2000, "text string, lang string")
    # one text fills half of the table; a language with numbers only can't be learnt
    hot = spark.createDataFrame([(english, "en")] * 3000 + [(f"{french} {k}", "fr") for k in range(3000)] + [("12", "xx")], "text string, lang string")
    for table in (few, hot):
        sample = language._sample(table, "lang", "text", 60)
        assert 2 <= sample.num_rows <= 120 and len(set(sample["text"].to_pylist())) == sample.num_rows
        got = label_languages(table, fit_language_model(table)).filter("lang != 'xx'").select("lang", "lang_pred").distinct().collect()
        assert {tuple(x) for x in got} == {("en", "en"), ("fr", "fr")}


def test_neighbours_recall_and_odd_vectors(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(3000, 8)).astype(np.float32) * random.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    odd = [(9000, None), (9020, [0.0] * 8), (9040, [float("nan")] * 8), (9060, [None] + [1.0] * 7)]
    table = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = {}
    for x in nearest(table, table.filter("vec_id % 100 = 0"), k=10).collect():
        found.setdefault(x.query_id, {})[x.vec_id] = x.score
    scores = vectors.astype(float) @ vectors[::100].astype(float).T
    right = 0
    for k in range(30):
        own = scores[:, k].copy()
        own[100 * k] = -np.inf
        right += len(set(np.argsort(-own)[:10].tolist()) & set(found[100 * k]))
    assert len(found) == 30 and right >= 0.9 * 300
    assert nearest(table.limit(0), table, k=10).count() == 0


def test_lists_of_neighbours_grow_in_number_not_in_length(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(neighbours, "SAMPLE", 300)
    monkeypatch.setattr(neighbours, "CELL_SIZE", 50)
    monkeypatch.setattr(neighbours, "LIST_SIZE", 40)
    monkeypatch.setattr(neighbours, "SEEDS", 10)
    vectors, lengths = np.random.default_rng(6).normal(size=(16_000, 4)), []
    for n in (2000, 16_000):
        where = str(tmp_path / str(n))
        monkeypatch.setattr(neighbours, "new_run_dir", lambda *_: where)
        table = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(vectors[:n])], "vec_id long, embedding array<double>")
        found = nearest(table, table.filter("vec_id < 40"), k=10).groupBy("query_id").agg(F.collect_list("vec_id").alias("ids")).collect()
        scores = vectors[:40] @ vectors[:n].T
        scores[np.arange(40), np.arange(40)] = -np.inf
        best = np.argsort(-scores, 1)[:, :10]
        assert sum(len(set(best[x.query_id].tolist()) & set(x.ids)) for x in found) >= 0.9 * 400
        sizes = spark.read.parquet(where).select(F.explode("lists")).groupBy("col").count()
        lengths.append(sizes.agg(F.mean("count")).first()[0])
    assert max(lengths) < 1.5 * min(lengths)


def test_vectors_of_two_lengths_are_refused(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="different lengths"):
        nearest(table, table).count()


def test_preference_examples_share_their_prompt(spark):
    # turns made up for the test
    rows = [(1, s, 0, "user", "hi") for s in ("chosen", "rejected")] + [(1, "chosen", 1, "assistant", "yes"), (1, "rejected", 1, "assistant", None), (2, "chosen", 0, None, "x")]
    got = {x.pair_id: x for x in preference_examples(spark.createDataFrame(rows + rows[:1], "pair_id long, side string, turn int, role string, text string")).collect()}
    assert got[1].prompt == "<|user|>\nhi<|end|>\n" and got[1].common_turns == 1
    assert got[1].chosen == "<|assistant|>\nyes<|end|>\n" and got[1].rejected == "<|assistant|>\n<|end|>\n"
    assert [tuple(x) for x in got[1].chosen_mask] == [(14, False), (11, True)]
    assert (got[2].prompt, got[2].rejected, got[2].rejected_mask) == ("", "", [])


def test_language_labels_send_each_text_once(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    plan = label_languages(docs, None)._jdf.queryExecution().optimizedPlan().toString()
    assert "judged text" not in plan


def test_packing_cuts_stored_ids_without_python_workers(spark):
    docs = spark.createDataFrame([(1, "some words " * 40), (2, None), (3, "a few more")], "doc_id long, text string").coalesce(1)
    pieces = pack(docs, TOKENIZER, length=16)
    assert "MapInArrow" not in pieces._jdf.queryExecution().optimizedPlan().toString()
    rows = sorted(pieces.collect(), key=lambda x: (x.sequence_id, x.offset))
    assert all(x.length == len(x.ids) // 4 == min(16 - x.offset, x.doc_tokens - x.start) for x in rows)
    whole = b"".join(x.ids for x in sorted(pack(docs, TOKENIZER, length=4096).collect(), key=lambda x: x.offset))
    assert b"".join(x.ids for x in rows) == whole and len(rows) > 5
