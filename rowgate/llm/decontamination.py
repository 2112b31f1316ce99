"""Find passages of benchmark items in documents.

An item is cut into windows of ``window`` words; a shorter item is one window of its own length. A document holds a
window if all its words occur in order, so each single word of a window is necessary for a match. The rarest one is
its prefix: document words are joined with the prefix words only, which few positions survive. The prefix word's place
fixes where the window has to start and end in the document; starts outside the text are dropped by that bound, and the
rest is compared word by word over the window's whole length.

Benchmarks are small next to a corpus. Their windows are dealt into blocks whose size has a fixed bound; each block is
sent to all tasks and compared with every document, and the findings of several blocks are merged by document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm.words import ALPHANUMERIC, split_words, text_slices
from rowgate.workspace import shared_root

WINDOW = 13
#: Least share of a document's words inside benchmark windows that makes it contaminated: one in twenty.
WORDS_PER_HIT = 20
#: Words of all windows of a block; a word takes 8 bytes.
BLOCK_WORDS = 4_000_000


def item_windows(items: DataFrame, window: int, item_id: str, text: str) -> DataFrame:
    """Every window of every item: (item, words) with words as signed 64-bit hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = split_words(part["text"], ALPHANUMERIC)
            found = words.hashes.view(np.int64)
            for item, a, b in zip(part["item"].to_pylist(), words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                if b > a:
                    size = min(window, b - a)
                    rows = [found[i : i + size] for i in range(a, b - size + 1)]
                    yield pa.record_batch([pa.array([item] * len(rows), part["item"].type), pa.array(rows, pa.list_(pa.int64()))], names=["item", "words"])

    kind = items.schema[item_id].dataType.simpleString()
    return items.select(F.col(item_id).alias("item"), F.col(text).alias("text")).mapInArrow(cut, f"item {kind}, words array<bigint>").distinct()


def _word_frequencies(docs: DataFrame, text: str, vocabulary: np.ndarray) -> np.ndarray:
    """How often each of these sorted words occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for part in text_slices(batches, "text"):
            at = _positions(vocabulary, split_words(part["text"], ALPHANUMERIC).hashes)[1]
            total += np.bincount(at, minlength=len(vocabulary))
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], names=["word", "n"])

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(vocabulary), np.int64)
    out[counts["word"].to_numpy()] = counts["n"].to_numpy()
    return out


def _positions(vocabulary: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the words that are in the sorted vocabulary, and their places there."""
    low = np.zeros(1 << 16, bool)
    low[(vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
    near = np.flatnonzero(low[(words & np.uint64(0xFFFF)).astype(np.int64)])
    at = np.minimum(np.searchsorted(vocabulary, words[near]), len(vocabulary) - 1)
    same = vocabulary[at] == words[near]
    return near[same], at[same]


class _Block:
    """Windows of a block, indexed by their rarest words."""

    @classmethod
    def build(cls, windows: pa.Table, docs: DataFrame, text: str) -> _Block | None:
        if not windows.num_rows:
            return None
        vocabulary = np.unique(windows["words"].combine_chunks().flatten().to_numpy().view(np.uint64))
        return cls(windows, vocabulary, _word_frequencies(docs, text, vocabulary))

    def __init__(self, windows: pa.Table, vocabulary: np.ndarray, frequency: np.ndarray) -> None:
        lists = windows["words"].combine_chunks()
        first = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy())).astype(np.int64)
        flat = lists.flatten().to_numpy().view(np.uint64)
        self.sizes = np.diff(first)
        self.words = np.zeros((len(self.sizes), self.sizes.max()), np.uint64)
        inside = np.arange(self.words.shape[1]) < self.sizes[:, None]
        self.words[inside] = flat
        seen = np.full(self.words.shape, np.iinfo(np.int64).max)
        seen[inside] = frequency[np.searchsorted(vocabulary, flat)]
        place = seen.argmin(1)
        rarest = self.words[np.arange(len(place)), place]
        order = np.argsort(rarest, kind="stable")
        self.prefix, start = np.unique(rarest[order], return_index=True)
        self.first = np.append(start, len(order))
        self.window, self.place = order, place[order]
        self.items = windows["item"].combine_chunks()

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and window of each occurrence in texts whose words begin at ``first``."""
        at, prefix = _positions(self.prefix, words)
        many = self.first[prefix + 1] - self.first[prefix]
        entry = np.repeat(self.first[prefix] - np.cumsum(many) + many, many) + np.arange(many.sum())
        at = np.repeat(at, many)
        window, start = self.window[entry], at - self.place[entry]
        text = np.searchsorted(first, at, side="right") - 1
        fits = (start >= first[text]) & (start + self.sizes[window] <= first[text + 1])
        start, window = start[fits], window[fits]
        for k in range(self.words.shape[1]):
            short = self.sizes[window] <= k
            same = short | (words[np.minimum(start + k, len(words) - 1)] == self.words[window, k])
            start, window = start[same], window[same]
        return start, window


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Documents with the benchmark passages in them, one row for each row of ``docs``.

    Words are runs of letters and digits, A-Z as a-z. Columns: the id under its name, ``n_words``, ``n_hit`` (words
    inside any occurrence of a window), ``items`` (ids of items with such windows, each once, ascending) and
    ``contaminated`` (at least one word in twenty is hit). Null and empty texts have no words and are clean, as is all
    if there are no items. An item without words matches nothing; one without id hits words but is not listed. Rows that
    repeat an id are judged by their own texts. Other columns are left out.
    """
    spark = docs.sparkSession
    shared_root(spark)
    windows = item_windows(items, window, item_id, text)
    n_words = windows.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = max(1, -(-n_words // BLOCK_WORDS))
    item = items.schema[item_id].dataType.simpleString()
    rows = docs.select(
        F.col(doc_id).alias("doc"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        F.lit(b"").alias("hits"), F.lit(None).cast(f"array<{item}>").alias("items"),
    )
    for number in range(blocks):
        mine = windows if blocks == 1 else windows.filter(F.pmod(F.hash("words"), F.lit(blocks)) == number)
        sent = spark.sparkContext.broadcast(_Block.build(mine.toArrow(), docs, text))
        rows = rows.mapInArrow(lambda batches, sent=sent: _compare(batches, sent.value), rows.schema)
        if number < blocks - 1:
            rows = rows.checkpoint()  # so that a task holds one block at a time
    contaminated = (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words"))
    return rows.select(F.col("doc").alias(doc_id), "n_words", "n_hit", "items", contaminated.alias("contaminated"))


def _compare(batches: Iterator[pa.RecordBatch], block: _Block | None) -> Iterator[pa.RecordBatch]:
    """Add a block's findings to those of earlier blocks."""
    for part in text_slices(batches, "text"):
        words = split_words(part["text"], ALPHANUMERIC)
        n, first = len(words.hashes), words.first
        edges = np.zeros(n + 1, np.int64)
        items = [set(x or ()) for x in part["items"].to_pylist()]
        if block is not None and n:
            start, window = block.find(words.hashes, first)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + block.sizes[window], -1)
            text = np.searchsorted(first, start, side="right") - 1
            pairs = np.unique(np.stack([text, window], 1), axis=0)
            for k, item in zip(pairs[:, 0].tolist(), block.items.take(pa.array(pairs[:, 1])).to_pylist(), strict=True):
                if item is not None:
                    items[k].add(item)
        hit = np.cumsum(edges[:n]) > 0
        bits, n_hit = [], []
        for a, b, before in zip(first[:-1].tolist(), first[1:].tolist(), part["hits"].to_pylist(), strict=True):
            own = hit[a:b]
            if before:
                own = own | np.unpackbits(np.frombuffer(before, np.uint8), count=b - a).astype(bool)
            n_hit.append(int(own.sum()))
            bits.append(np.packbits(own).tobytes() if n_hit[-1] else b"")
        columns = {"n_words": pa.array(words.counts), "n_hit": pa.array(n_hit, pa.int64()), "hits": pa.array(bits, pa.binary()), "items": pa.array([sorted(x) for x in items], part["items"].type)}
        yield pa.record_batch([columns.get(name, part[name]) for name in part.schema.names], names=part.schema.names)


def documents_with_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents against all benchmark items: hit words, items found and the verdict."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), "contaminated")
