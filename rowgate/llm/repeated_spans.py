"""Remove long passages that occur more than once in a corpus.

Every run of ``window`` words is an edge of the corpus' token graph: it leads from its first ``window - 1`` words to its
last ones. An edge that occurs twice is part of a repeated passage. Where repeated edges follow each other in a text
they are compacted to one path, kept as its source coordinates (first word, words), and a join brings the paths back to
the text, from which the covered words are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm.repeats import mark_repeated
from rowgate.llm.words import mix, split_words, text_slices, word_runs

WINDOW = 35


def repeated_paths(docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Maximal runs of repeated ``window``-word edges: (doc_key, text_key, paths), for texts that have any.

    ``paths`` holds little-endian 32-bit pairs: the path's first word and its number of words.
    """

    def edges(part: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        words = split_words(part["text"], fold=False)
        found, at = words.grams(window)
        second = word_runs(mix(words.hashes), words.first, window)[0]
        return part.select(["doc_key", "text_key"]), found, np.searchsorted(at, words.first), second

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for data in batch["repeated"].to_pylist():
                at = np.frombuffer(data, "<u4").astype(np.int64)
                new = np.flatnonzero(np.diff(at, prepend=-window - 1) > 1)
                last = np.append(new[1:], len(at)) - 1
                paths.append(np.stack([at[new], at[last] - at[new] + window], 1).astype("<u4").tobytes())
            yield pa.record_batch([batch["doc_key"], batch["text_key"], pa.array(paths, pa.binary())], names=["doc_key", "text_key", "paths"])

    keyed = docs.select(F.col(doc_id).alias("doc_key"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    kind = keyed.schema["doc_key"].dataType.simpleString()
    marked = mark_repeated(keyed, edges, f"doc_key {kind}, text_key long")
    found = marked.filter(F.length("repeated") > 0).mapInArrow(compact, f"doc_key {kind}, text_key long, paths binary")
    return found.dropDuplicates(["doc_key", "text_key"])


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text without the words that a repeated run of ``window`` words covers; every copy of a passage goes.

    Returns one row for each input row: the id under its name, ``n_words``, ``n_removed`` and ``kept``, the other words
    joined by one space. Null and empty texts have no words, texts shorter than ``window`` lose none. Copies of a text
    lose all their words if they are long enough; rows that repeat an id are judged by their own texts. Other columns
    are left out and may have any name.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = split_words(part["text"], fold=False)
            counts, removed, kept = words.counts, [], []
            data = words.data.tobytes()
            for n, first, paths in zip(counts.tolist(), words.first.tolist(), part["paths"].to_pylist(), strict=False):
                gone = np.zeros(n, bool)
                for start, length in np.frombuffer(paths or b"", "<u4").reshape(-1, 2).tolist():
                    gone[start : start + length] = True
                left = first + np.flatnonzero(~gone)
                removed.append(n - len(left))
                kept.append(b" ".join([data[a:b] for a, b in zip(words.starts[left].tolist(), words.ends[left].tolist(), strict=True)]).decode("utf-8", "replace"))
            yield pa.record_batch([part["doc_key"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept)], names=["doc_key", "n_words", "n_removed", "kept"])

    paths = repeated_paths(docs, window, doc_id, text).withColumnsRenamed({"doc_key": "path_doc", "text_key": "path_text"})
    keyed = docs.select(F.col(doc_id).alias("doc_key"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    joined = keyed.join(paths, F.col("doc_key").eqNullSafe(F.col("path_doc")) & (F.col("text_key") == F.col("path_text")), "left")
    kind = keyed.schema["doc_key"].dataType.simpleString()
    out = joined.select("doc_key", "text", "paths").mapInArrow(cut, f"doc_key {kind}, n_words long, n_removed long, kept string")
    return out.withColumnRenamed("doc_key", doc_id)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents: words, words removed as repeated passages, and a digest of the text that stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    kept = remove_repeated_spans(docs.select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"), F.length("kept").alias("kept_chars"))
