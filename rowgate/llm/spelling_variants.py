"""Group spelling variants: words that differ by one character, each led to the most frequent of them.

Words that differ in one place share all before it and all behind it. These two parts are nodes in a trie of the words
and in one of the reversed words. A node's number is a hash of its path, so all tasks number alike without an exchange.
Each word gives one pair of numbers (prefix node, suffix node) for each character that may be skipped and one for each
place where another word may have a character more. Words that meet in a pair are neighbours, and all neighbours meet in
exactly one. A pair holds at most as many words as there are characters, and its neighbours are counted and compared in
order, never listed two by two.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowgate.llm.words import split_words, text_slices
from rowgate.workspace import join, new_run_dir

LETTERS = r"[A-Za-zÀ-ÿ]"
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 500_000
#: Bytes of words that are numbered at once; their pairs take some 50 times as much.
SLICE_BYTES = 1 << 18
_EVERY_BYTE = np.ones(256, bool)


def count_words(docs: DataFrame, text: str = "text", min_length: int = 7, letters: str = LETTERS) -> DataFrame:
    """How often each word occurs in all texts: (word, n). Words are runs of ``letters``; A-Z become a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, seen = re.compile(f"{letters}{{{min_length},}}"), Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for said in batch["text"]:
                # bytes.lower() leaves all but A-Z as they are
                seen.update(found.findall((said.as_py() or "").encode().lower().decode()))
                if len(seen) >= HELD_WORDS:
                    yield rows()
                    seen.clear()
        yield rows()

    return docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All (prefix node, suffix node) pairs of words.

    ``skips`` is true for pairs that leave a character out. Of equal characters side by side, any one may be left out to
    the same effect; ``shorter`` is true for the first, so that a word and one a character shorter meet once.
    """
    for part in text_slices(batches, "word", SLICE_BYTES):
        words = split_words(part["word"], _EVERY_BYTE, fold=False)
        opens = np.flatnonzero((words.data & 0xC0) != 0x80)  # first byte of each character
        word = np.searchsorted(words.starts, opens, side="right") - 1
        start, end = words.starts[word], words.ends[word]
        after = np.append(opens[1:], len(words.data))
        own = words.range_hashes(opens, after)
        first = np.append(True, (own[1:] != own[:-1]) | (word[1:] != word[:-1]))[: len(own)]
        before, behind = words.range_hashes(start, opens), words.range_hashes(opens, end)
        whole, nothing = words.range_hashes(words.starts, words.ends), words.range_hashes(words.ends, words.ends)
        n, each = len(opens), len(words.starts)
        ids = part["id"].to_numpy()
        yield pa.record_batch({
            "prefix": np.concatenate([before, before, whole]).view(np.int64),
            "suffix": np.concatenate([words.range_hashes(after, end), behind, nothing]).view(np.int64),
            "id": np.concatenate([ids[word], ids[word], ids]),
            "skips": pa.array(np.repeat([True, False], [n, n + each])),
            "shorter": pa.array(np.append(first, np.zeros(n + each, bool))),
        })


def _neighbours(words: DataFrame) -> DataFrame:
    """For each word with neighbours: their number and the smallest of their ids."""
    pairs = words.select("id", "word").mapInArrow(node_pairs, "prefix long, suffix long, id long, skips boolean, shorter boolean")
    # those that skip a character come first, by id; at most one word, which skips none, comes last
    order = Window.partitionBy("prefix", "suffix").orderBy(F.desc("skips"), "id")
    group = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    skipping, shorter, whole = F.when(F.col("skips"), F.col("id")), F.when(F.col("shorter"), F.col("id")), F.when(~F.col("skips"), F.col("id"))
    seen = pairs.select(
        "id", "skips", "shorter", F.lead(skipping).over(order).alias("next"),
        *(F.count(x).over(group).alias(f"{name}_n") for name, x in (("skipping", skipping), ("shorter", shorter), ("whole", whole))),
        *(F.min(x).over(group).alias(f"{name}_id") for name, x in (("skipping", skipping), ("shorter", shorter), ("whole", whole))),
    ).filter("skipping_n + whole_n > 1")
    replaced = F.when(F.col("id") == F.col("skipping_id"), F.col("next")).otherwise(F.col("skipping_id"))
    met = seen.select(
        "id",
        F.when(F.col("skips"), F.col("skipping_n") - 1 + F.when(F.col("shorter"), F.col("whole_n")).otherwise(0)).otherwise(F.col("shorter_n")).alias("near"),
        F.when(F.col("skips"), F.least(replaced, F.when(F.col("shorter"), F.col("whole_id")))).otherwise(F.col("shorter_id")).alias("best"),
    )
    return met.filter("near > 0").groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame, longest: int) -> DataFrame:
    """Where the chain of forms from each ``id`` ends; ``longest`` is the most steps that a chain may have."""
    at = forms.select("id", F.col("form_id").alias("root_id"))
    for _ in range(math.ceil(math.log2(max(1, longest)))):  # each round doubles the steps taken
        ahead = at.select(F.col("id").alias("root_id"), F.col("root_id").alias("ahead"))
        at = at.join(ahead, "root_id", "left").select("id", F.coalesce("ahead", "root_id").alias("root_id")).checkpoint()
    return at


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2, ratio: int = 10, letters: str = LETTERS) -> DataFrame:
    """All words of the texts, each with the form that it is probably a variant of.

    Words are runs of ``letters`` of at least ``min_length`` characters, A-Z in lower case, that occur ``min_count`` times
    or more in all texts together. Two are near if one inserted, deleted or replaced character makes them equal. A word's
    ``form`` is the most frequent near word (of equals, the first in code-point order) if that one is at least ``ratio``
    times as frequent; else null. ``root`` is where the forms of forms end, or the word itself. ``n`` and ``form_n`` count
    occurrences, ``n_near`` near words. Null and empty texts have no words; repeated texts count each. Intermediate tables
    lie under ``spark.checkpoint.dir``; the result reads them.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead back to a word")
    spark, where = docs.sparkSession, new_run_dir(docs.sparkSession, "spelling")
    counted = count_words(docs, text, min_length, letters).filter(F.col("n") >= min_count)
    # ids in order of preference as a form: the smallest of some ids is the best of their words
    counted.orderBy(F.desc("n"), "word").withColumn("id", F.monotonically_increasing_id()).write.parquet(join(where, "words"))
    words = spark.read.parquet(join(where, "words"))
    near = _neighbours(words)
    best = words.select(F.col("id").alias("best"), F.col("word").alias("best_word"), F.col("n").alias("best_n"))
    is_form = F.col("best_n") >= ratio * F.col("n")
    joined = words.join(near, "id", "left").join(best, "best", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        *(F.when(is_form, F.col(x)).alias(y) for x, y in (("best", "form_id"), ("best_word", "form"), ("best_n", "form_n"))),
    )
    joined.write.parquet(join(where, "forms"))
    forms = spark.read.parquet(join(where, "forms"))
    most = forms.agg(F.max("form_n")).first()[0] or 1
    roots = _roots(forms.filter("form_id is not null"), int(math.log(most, ratio)) + 1)
    ends = words.select(F.col("id").alias("root_id"), F.col("word").alias("root"))
    led = forms.join(roots, "id", "left").join(ends, "root_id", "left")
    return led.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
