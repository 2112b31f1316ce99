"""Score texts with a hierarchical Pitman-Yor language model of the whole corpus.

Each context has a restaurant whose customers are the words that followed it; each of its tables sends one customer to
the restaurant that all contexts share, and that one falls back on a uniform choice of words. The context of a word is
its predecessor's hash, cut to ``CONTEXT_BITS`` bits, so the number of restaurants is fixed while every word of every
training text takes a seat.

Texts are worked on in slices. A slice keeps its own tokens and asks for the probability of each distinct pair of word
and context once, however often its texts use it. Words are dealt to buckets by hash. A bucket holds the training counts
of its words, so it can seat their customers on its own, given the number of tables in each restaurant. Gibbs sampling
goes over the buckets; between sweeps only these numbers are added up. A bucket's seating follows from its row and the
totals of the sweeps before, so a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm.repeats import from_planes, to_planes
from rowgate.llm.words import mix, split_words, text_slices
from rowgate.workspace import join, new_run_dir

CONTEXT_BITS = 12
CONTEXTS = 1 << CONTEXT_BITS
#: Sweeps of the sampler, and how many of them are not averaged.
SWEEPS, BURN_IN = 4, 1
#: Concentration of every restaurant; its discount is estimated from the counts.
STRENGTH = 0.5
SLICE_BYTES = 2_000_000
#: Bytes of packed questions to one bucket that a task answers at once; a bucket with more gets several tasks.
PART_BYTES = 16 << 20
END, START = np.uint64(0x454E44), np.uint64(0x5354415254)

#: Logarithms travel as multiples of this.
LOG_STEP = 2.0**-14

_SLICE = "slice long, bucket int, size long, words binary, word binary, context binary, count binary, ids array<{id}>, sizes array<bigint>, tokens binary"
_BUCKET = "bucket int, part int, parts int, words binary, word binary, context binary, count binary, questions array<struct<slice:bigint,pairs:binary>>"
_ANSWER = "slice long, bucket int, chance binary, seen binary"


@dataclass
class Totals:
    """Customers and tables of each context's restaurant, tables of the shared one, and counts of the corpus."""

    customers: np.ndarray
    tables: np.ndarray
    shared_tables: int
    tokens: int
    words: int
    discounts: tuple[float, float]


_ANSWERS = pa.schema({"slice": pa.int64(), "bucket": pa.int32(), "chance": pa.binary(), "seen": pa.binary()})


def _rows(names: str, rows: list[tuple], *kinds: pa.DataType) -> dict[str, pa.Array]:
    return {name: pa.array(x, kind) for name, x, kind in zip(names.split(), zip(*rows, strict=True), kinds, strict=True)}


def _packed(words: np.ndarray, pairs: np.ndarray, count: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """Sorted hashes of words, and sorted pairs of a place among them and a context, with their counts."""
    return to_planes(words, 8), to_planes(np.diff(pairs >> CONTEXT_BITS, prepend=0), 4), to_planes(pairs & (CONTEXTS - 1), 2), to_planes(count, 8)


def _places(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Of each pair: the place of its word, and its context."""
    return np.cumsum(from_planes(row["word"], 4, np.int64)), from_planes(row["context"], 2, np.int64)


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return *_places(row), from_planes(row["count"], 8, np.int64)


def _pack(slices: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """A slice's pairs of word and context, one row for each bucket, and a row with its texts as places in these pairs."""
    task = TaskContext.get().partitionId() << 32
    for number, part in enumerate(slices):
        words, docs = split_words(part["text"]), part.num_rows
        first = words.first + np.arange(docs + 1)
        tokens = np.insert(words.hashes, words.first[1:], END)
        before = np.append(START, tokens[:-1])
        before[first[:-1]] = START
        distinct, word = np.unique(tokens, return_inverse=True)
        by = (distinct % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(by, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        context = (mix(before) >> np.uint64(64 - CONTEXT_BITS)).astype(np.int64)
        pairs, use = np.unique((place[word] << CONTEXT_BITS) | context, return_inverse=True)
        learns = np.repeat(part["learns"].to_numpy(zero_copy_only=False).astype(bool), np.diff(first))
        count = np.bincount(use[learns], minlength=len(pairs))
        cuts = np.searchsorted(by[order], np.arange(buckets + 1))
        pair_cuts = np.searchsorted(pairs, cuts << CONTEXT_BITS)
        rows = []
        for b in np.flatnonzero(np.diff(cuts)).tolist():
            own = slice(pair_cuts[b], pair_cuts[b + 1])
            packed = _packed(distinct[order[cuts[b] : cuts[b + 1]]], pairs[own] - (cuts[b] << CONTEXT_BITS), count[own])
            rows.append((task + number, b, sum(map(len, packed)), *packed, None, None, None))
        rows.append((task + number, *[None] * 6, part["id"].to_pylist(), np.diff(first), to_planes(use.astype(np.uint32), 4)))
        kinds = (pa.int64(), pa.int32(), pa.int64(), *[pa.binary()] * 4, pa.list_(part["id"].type), pa.list_(pa.int64()), pa.binary())
        yield pa.RecordBatch.from_pydict(_rows("slice bucket size words word context count ids sizes tokens", rows, *kinds))


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (batch.slice(k, 1).to_pylist()[0] for batch in batches for k in range(batch.num_rows))


def _merge(rows: pa.Table) -> pa.Table:
    """The pairs of some rows of one bucket as one row, with their counts added up, and each slice's places among them."""
    found = list(_one_by_one(rows.to_batches()))
    own = [(from_planes(x["words"], 8, np.uint64), *_unpack(x)) for x in found]
    words = np.unique(np.concatenate([x[0] for x in own]))
    keys = [(np.searchsorted(words, hashes)[word] << CONTEXT_BITS) | context for hashes, word, context, _ in own]
    pairs, at = np.unique(np.concatenate(keys), return_inverse=True)
    count = np.bincount(at, weights=np.concatenate([x[3] for x in own])).astype(np.int64)
    asked = np.split(at, np.cumsum([len(x) for x in keys])[:-1])
    questions = [{"slice": x["slice"], "pairs": to_planes(np.diff(y, prepend=0), 4)} for x, y in zip(found, asked, strict=True) if "slice" in x]
    row = *(found[0][x] for x in ("bucket", "part", "parts")), *_packed(words, pairs, count), questions
    question = pa.struct([("slice", pa.int64()), ("pairs", pa.binary())])
    return pa.table(_rows("bucket part parts words word context count questions", [row], *[pa.int32()] * 3, *[pa.binary()] * 4, pa.list_(question)))


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Sample how many tables the customers of each dish take.

    ``fresh`` is the weight of a new table against that of a customer seated before. Customers come one by one; from
    the 16th on, an eighth of those already there come at once.
    """
    tables = (customers > 0).astype(np.int64)
    left = np.flatnonzero(customers > 1)
    seated = 1
    while len(left):
        group = np.minimum(max(1, seated // 8), customers[left] - seated)
        chance = fresh[left]
        tables[left] += random.binomial(group, chance / (chance + seated - discount * tables[left]))
        seated += max(1, seated // 8)
        left = left[customers[left] > seated]
    return tables


def _sweeps(bucket: int, word: np.ndarray, context: np.ndarray, count: np.ndarray, past: list[Totals]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """After each sweep: tables of each pair, tables of each word in the shared restaurant, and the probability of each pair before it."""
    tables = (count > 0).astype(np.int64)
    shared = np.minimum(1, np.bincount(word, weights=tables)).astype(np.int64)
    for number, total in enumerate(past):
        random = np.random.default_rng([bucket, number])
        low, high = total.discounts
        sent = np.bincount(word, weights=tables)
        all_sent = total.tables.sum()
        base = (STRENGTH + high * total.shared_tables) / (total.words + 1)
        parent = (sent - high * shared + base) / (all_sent + STRENGTH)
        new = (STRENGTH + low * total.tables[context]) * parent[word]
        chance = (count - low * tables + new) / (total.customers[context] + STRENGTH)
        tables = seat(count, new, low, random)
        sent = np.bincount(word, weights=tables).astype(np.int64)
        shared = seat(sent, np.full(len(sent), base), high, random)
        yield tables, shared, chance


def _totals(buckets: DataFrame, past: list[Totals]) -> Totals:
    """Seat all customers once more and add up what the next sweep has to know."""
    sent = buckets.sparkSession.sparkContext.broadcast(past)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        customers, tables, rest = np.zeros(CONTEXTS), np.zeros(CONTEXTS), np.zeros(7)
        for row in _one_by_one(batches):
            word, context, count = _unpack(row)
            now = (count > 0).astype(np.int64)
            own = np.bincount(word, weights=now)
            shared = np.minimum(own, 1)
            for now, shared, _ in _sweeps(row["bucket"], word, context, count, sent.value):
                own = np.bincount(word, weights=now)
            customers += np.bincount(context, weights=count, minlength=CONTEXTS)
            tables += np.bincount(context, weights=now, minlength=CONTEXTS)
            rest += [shared.sum(), count.sum(), (own > 0).sum(), (count == 1).sum(), (count == 2).sum(), (own == 1).sum(), (own == 2).sum()]
        yield pa.record_batch([pa.array(np.arange(CONTEXTS + 7)), pa.array(np.append(customers, rest)), pa.array(np.append(tables, np.zeros(7)))], names=["place", "a", "b"])

    found = buckets.select("bucket", "word", "context", "count").mapInArrow(add, "place long, a double, b double").groupBy("place").agg(F.sum("a"), F.sum("b")).toPandas().sort_values("place")
    a, b = (found.iloc[:, k].to_numpy().astype(np.int64) for k in (1, 2)) if len(found) else [np.zeros(CONTEXTS + 7, np.int64)] * 2
    shared, tokens, words, *ones = a[CONTEXTS:].tolist()
    discounts = tuple(min(0.95, max(0.05, one / max(1, one + 2 * two))) for one, two in (ones[:2], ones[2:]))
    return Totals(a[:CONTEXTS], b[:CONTEXTS], shared, tokens, words, discounts)


def _price(row: dict, past: list[Totals]) -> tuple[np.ndarray, np.ndarray]:
    """Of each pair in a bucket: its log10 probability in steps below 0, and how often the training texts hold its word."""
    word, context, count = _unpack(row)
    chance = np.mean([x[2] for x in _sweeps(row["bucket"], word, context, count, past)][BURN_IN:], 0)
    return np.round(-np.log10(chance) / LOG_STEP).astype(np.uint32), np.bincount(word, weights=count).astype(np.int64)[word]


def _answers(row: dict, chance: np.ndarray, seen: np.ndarray) -> Iterator[dict]:
    for question in row["questions"]:
        at = np.cumsum(from_planes(question["pairs"], 4, np.int64))
        yield {"slice": question["slice"], "bucket": row["bucket"], "chance": to_planes(chance[at], 3), "seen": to_planes(seen[at], 8)}


def _answer_part(part: pa.Table, bucket: pa.Table) -> pa.Table:
    """Answers to the questions of one part, which holds some of its bucket's pairs."""
    answers = []
    for row in _one_by_one(part.to_batches()):
        known = bucket.slice(0, 1).to_pylist()[0]
        (word, context), (all_words, all_contexts) = _places(row), _places(known)
        own = np.searchsorted(from_planes(known["words"], 8, np.uint64), from_planes(row["words"], 8, np.uint64))[word]
        at = np.searchsorted((all_words << CONTEXT_BITS) | all_contexts, (own << CONTEXT_BITS) | context)
        answers += _answers(row, from_planes(known["chance"], 3, np.uint32)[at], from_planes(known["seen"], 8, np.int64)[at])
    return pa.Table.from_pylist(answers, _ANSWERS)  # no slice may have come to this part


def score_texts(docs: DataFrame, learns: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of each text under a model of the texts for which ``learns`` is true.

    Columns: the id under its name, ``n_tokens`` (words and one end), ``n_known`` (tokens that the training texts hold),
    ``train_tokens``, ``base_score`` (single words, one added to each count) and ``score``. A null or empty text is one
    end. Rows that repeat an id are scored each for itself; without training texts all words are unknown. Other columns
    are left out. Slices and buckets lie in a folder under ``spark.checkpoint.dir`` that the result reads.
    """
    spark = docs.sparkSession
    n_buckets = 6 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[doc_id].dataType.simpleString()
    where = new_run_dir(spark, "scoring")
    keyed = docs.select(F.col(doc_id).alias("id"), F.coalesce(learns, F.lit(False)).alias("learns"), F.col(text).alias("text"))
    keyed.mapInArrow(lambda batches: _pack(text_slices(batches, "text", SLICE_BYTES), n_buckets), _SLICE.format(id=kind)).write.parquet(join(where, "slices"), compression="zstd")
    slices = spark.read.parquet(join(where, "slices"))
    asked = slices.filter("bucket is not null")
    # one row for each bucket, so small enough to send to all tasks
    parts = F.broadcast(asked.groupBy("bucket").agg(F.ceil(F.sum("size") / PART_BYTES).cast("int").alias("parts")))
    asked = asked.join(parts, "bucket").withColumn("part", F.pmod(F.hash("slice"), "parts"))
    pairs = ["bucket", "part", "parts", "words", "word", "context", "count"]
    asked.select("slice", *pairs).groupBy("bucket", "part").applyInArrow(_merge, _BUCKET).write.parquet(join(where, "parts"), compression="zstd")
    merged = spark.read.parquet(join(where, "parts"))
    merged.filter("parts > 1").select(pairs).groupBy("bucket").applyInArrow(_merge, _BUCKET).write.parquet(join(where, "large"))
    large = spark.read.parquet(join(where, "large"))
    buckets = merged.filter("parts = 1").union(large)
    past: list[Totals] = []
    for _ in range(SWEEPS):
        past.append(_totals(buckets, past))
    total, sent = past[0], spark.sparkContext.broadcast(past)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _one_by_one(batches):
            yield pa.RecordBatch.from_pylist(list(_answers(row, *_price(row, sent.value))), _ANSWERS)

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _one_by_one(batches):
            chance, seen = _price(row, sent.value)
            found = *(row[x] for x in ("bucket", "parts", "words", "word", "context")), to_planes(chance, 3), to_planes(seen, 8)
            yield pa.RecordBatch.from_pydict(_rows("bucket parts words word context chance seen", [found], pa.int32(), pa.int32(), *[pa.binary()] * 5))

    def give_back(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")
        chance = -LOG_STEP * np.concatenate([from_planes(x.as_py(), 3, np.uint32) for x in answers["chance"]])
        seen = np.concatenate([from_planes(x.as_py(), 8, np.int64) for x in answers["seen"]])
        ids, sizes = texts["ids"][0].values, texts["sizes"][0].values
        first = np.cumsum(sizes.to_numpy()) - sizes.to_numpy()
        use = from_planes(texts["tokens"][0].as_py(), 4, np.uint32)
        each = (seen > 0).astype(np.int64), np.log10((seen + 1) / (total.tokens + total.words + 1)), chance
        return pa.table([ids, sizes, *(pa.array(np.add.reduceat(x[use], first)) for x in each)], names=[doc_id, "n_tokens", "n_known", "base_score", "score"])

    priced = large.mapInArrow(price, "bucket int, parts int, words binary, word binary, context binary, chance binary, seen binary")
    priced = priced.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    in_parts = merged.filter("parts > 1").groupBy("bucket", "part").cogroup(priced.groupBy("bucket", "part")).applyInArrow(_answer_part, _ANSWER)
    answers = merged.filter("parts = 1").mapInArrow(answer, _ANSWER).union(in_parts)
    texts = slices.filter("bucket is null").select("slice", "ids", "sizes", "tokens")
    out = texts.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(give_back, f"`{doc_id}` {kind}, n_tokens long, n_known long, base_score double, score double")
    return out.withColumn("train_tokens", F.lit(total.tokens).cast("long"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A seventh of all ids, by checksum, that the model doesn't learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log10 probability of all documents under a model of those that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scores = score_texts(docs, ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
