"""Token ids and token counts of texts by a public tokenizer, encoding each distinct word once.

Most tokenizer time goes into words that were encoded before. Here white space always ends a pre-token and is dropped
from the ids, so the ids of a text are those of its white-space separated words, one after the other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm.repeats import from_planes, to_planes
from rowgate.llm.words import mix, split_words, text_buffer, text_slices

#: Words encoded by one library call; bounds the memory of its results.
ENCODE_AT_ONCE = 2_000
#: Bytes of text whose distinct words travel together.
COUNT_SLICE_BYTES = 4 << 20


def load_tokenizer(path: str) -> str:
    """The tokenizer file's text, to be sent to tasks. Refuses one whose ids depend on the white space around a word."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    both = encode_words(open_tokenizer(text), ["one two\n three", "one", "two", "three"])
    if both[0] != both[1] + both[2] + both[3]:
        raise ValueError(f"{path}: the tokenizer does not drop white space between words")
    return text


def open_tokenizer(text: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    return Tokenizer.from_str(text)


def encode_words(tokenizer, words: list[str]) -> list[list[int]]:
    out: list[list[int]] = []
    for k in range(0, len(words), ENCODE_AT_ONCE):
        out += [x.ids for x in tokenizer.encode_batch(words[k : k + ENCODE_AT_ONCE], add_special_tokens=False)]
    return out


class WordIds:
    """Token ids of the words seen so far, found by word hash; forgets all when it holds ``most`` words."""

    def __init__(self, tokenizer: str, most: int = 1_500_000) -> None:
        self.tokenizer, self.most = open_tokenizer(tokenizer), most
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def find(self, hashes: np.ndarray, texts) -> np.ndarray:
        """Places of these sorted distinct words. ``texts(which)`` gives the strings of those that are new."""
        if len(self.hashes) + len(hashes) > self.most:
            self._clear()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            ids = encode_words(self.tokenizer, texts(np.flatnonzero(new)))
            sizes = np.array([len(x) for x in ids], np.int32)
            flat = np.fromiter((y for x in ids for y in x), np.uint32, sizes.sum())
            where = at[new]
            self.hashes = np.insert(self.hashes, where, hashes[new])
            self.first = np.insert(self.first, where, len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, where, sizes)
            self.ids = np.concatenate([self.ids, flat])
            at = np.searchsorted(self.hashes, hashes)
        return at


def count_tokens(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of each text, without special tokens around it: (id, n_bytes, n_tokens), one row for each input row.

    A distinct word is encoded once for the whole corpus: words go by hash to buckets, with the frequencies of each word
    in the texts of a slice beside them; a bucket encodes its vocabulary, multiplies and adds up, and the sums go back to
    the texts. No token ids are kept. Null and empty texts have 0 bytes and 0 tokens; rows that repeat an id are counted
    each for itself; other columns are left out.
    """
    spark = docs.sparkSession
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent = spark.sparkContext.broadcast(load_tokenizer(tokenizer))
    kind = docs.schema[doc_id].dataType.simpleString()
    packed = f"slice long, bucket int, words array<string>, word binary, doc binary, times binary, ids array<{kind}>, sums array<bigint>"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, part in enumerate(text_slices(batches, "text", COUNT_SLICE_BYTES)):
            words = split_words(part["text"], fold=False)
            distinct, example, word = np.unique(words.hashes, return_index=True, return_inverse=True)
            pairs, times = np.unique(word * part.num_rows + words.owner, return_counts=True)
            word, doc = np.divmod(pairs, part.num_rows)
            by = (mix(distinct) % np.uint64(buckets)).astype(np.int32)
            place = np.zeros(len(distinct), np.int64)  # of the word within its bucket
            rows: dict[str, list] = {name: [] for name in ("slice", "bucket", "words", "word", "doc", "times", "ids", "sums")}
            of_pair = by[word]
            order = np.argsort(of_pair, kind="stable")
            cuts = np.searchsorted(of_pair[order], np.arange(buckets + 1))
            for b in range(buckets):
                mine = np.flatnonzero(by == b)
                if len(mine):
                    place[mine] = np.arange(len(mine))
                    own = order[cuts[b] : cuts[b + 1]]
                    add = (task + number, b, words.texts(example[mine]), *(to_planes(x.astype(np.uint32), 4) for x in (place[word[own]], doc[own], times[own])), None, None)
                    for column, value in zip(rows.values(), add, strict=True):
                        column.append(value)
            sizes = np.diff(text_buffer(part["text"])[1])
            for column, value in zip(rows.values(), (task + number, number % buckets, None, None, None, None, part["id"].to_pylist(), sizes), strict=True):
                column.append(value)
            yield _typed(rows, part["id"].type)

    def encode(bucket: pa.Table) -> pa.Table:
        lists = [x or [] for x in bucket["words"].to_pylist()]
        vocabulary = list({word for words in lists for word in words})
        n_tokens = {w: len(x) for k in range(0, len(vocabulary), ENCODE_AT_ONCE) for w, x in zip(vocabulary[k : k + ENCODE_AT_ONCE], encode_words(_tokenizer(sent), vocabulary[k : k + ENCODE_AT_ONCE]), strict=True)}
        sums = []
        for words, word, doc, times, sizes in zip(lists, *(bucket[x].to_pylist() for x in ("word", "doc", "times", "sums")), strict=True):
            if sizes is not None:
                sums.append(sizes)
                continue
            each = np.array([n_tokens[w] for w in words], np.int64)
            word, doc, times = (from_planes(x, 4, np.uint32) for x in (word, doc, times))
            sums.append(np.bincount(doc, weights=each[word] * times).astype(np.int64))
        none = [None] * bucket.num_rows
        return pa.Table.from_batches([_typed({"slice": bucket["slice"].to_pylist(), "bucket": none, "words": none, "word": none, "doc": none, "times": none, "ids": bucket["ids"].to_pylist(), "sums": sums}, bucket["ids"].type.value_type)])

    def add_up(part: pa.Table) -> pa.Table:
        for ids, sizes in zip(part["ids"].to_pylist(), part["sums"].to_pylist(), strict=True):
            if ids is not None:
                total = np.zeros(len(ids), np.int64)
                n_bytes, names = sizes, ids
        for ids, sums in zip(part["ids"], part["sums"], strict=True):
            if not ids.is_valid:
                found = sums.values.to_numpy()
                total[: len(found)] += found
        return pa.table({doc_id: pa.array(names, part["ids"].type.value_type), "n_bytes": pa.array(n_bytes, pa.int64()), "n_tokens": pa.array(total)})

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(pack, packed)
    sums = rows.groupBy("bucket").applyInArrow(encode, packed).select("slice", "ids", "sums")
    return sums.groupBy("slice").applyInArrow(add_up, f"`{doc_id}` {kind}, n_bytes long, n_tokens long")


_open: dict = {}


def _tokenizer(sent):
    """A worker's tokenizer, kept for its next groups."""
    if sent.value not in _open:
        _open.clear()
        _open[sent.value] = open_tokenizer(sent.value)
    return _open[sent.value]


def _typed(rows: dict[str, list], kind: pa.DataType) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.list_(pa.string()), pa.binary(), pa.binary(), pa.binary(), pa.list_(kind), pa.list_(pa.int64()))
    return pa.record_batch([pa.array(x, k) for x, k in zip(rows.values(), kinds, strict=True)], names=list(rows))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of all documents, and whether they exceed a context of 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counts = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)
