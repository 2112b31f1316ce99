"""Pack the token ids of documents into sequences of a fixed length by concatenating and cutting.

The first pass writes each document's ids, with its place among the tokens of its partition. The totals of the
partitions, one row each, are summed up to give every partition's place in the whole; so each document knows its global
offset without any task seeing more than its own rows. The second pass cuts the documents where a window ends. Only the
last window can need padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowgate.llm.tokens import WordIds, load_tokenizer
from rowgate.llm.words import split_words, text_slices
from rowgate.workspace import new_run_dir

SEQUENCE_LENGTH = 4096

_known: dict[str, WordIds] = {}


def _word_ids(tokenizer: str) -> WordIds:
    """A worker's word table, kept for its next tasks."""
    if tokenizer not in _known:
        _known.clear()
        _known[tokenizer] = WordIds(tokenizer)
    return _known[tokenizer]


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, doc_id: str, text: str) -> DataFrame:
    """Ids of each text and then ``end_id``: (id, part, place, n_tokens, ids); ``place`` counts the tokens before it in its part."""
    sent = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, task, before = _word_ids(sent.value), TaskContext.get().partitionId(), 0
        for part in text_slices(batches, "text"):
            words = split_words(part["text"], fold=False)
            distinct, example, word = np.unique(words.hashes, return_index=True, return_inverse=True)
            at = table.find(distinct, lambda which, words=words, example=example: words.texts(example[which]))
            end = len(distinct)  # stands for the end mark, after each text's last word
            word = np.insert(word, words.first[1:], end)
            sizes = np.append(table.sizes[at], 1).astype(np.int64)[word]
            first = np.append(table.first[at], len(table.ids))[word]
            ends = np.cumsum(sizes)
            ids = np.append(table.ids, np.uint32(end_id))[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1])].astype("<u4")
            text_ends = ends[words.first[1:] + np.arange(part.num_rows)]
            text_starts = np.append(0, text_ends[:-1])
            data = [ids[a:b].tobytes() for a, b in zip(text_starts.tolist(), text_ends.tolist(), strict=True)]
            yield pa.record_batch([part["id"], pa.array([task] * part.num_rows, pa.int64()), pa.array(before + text_starts), pa.array(text_ends - text_starts), pa.array(data, pa.binary())], names=["id", "part", "place", "n_tokens", "ids"])
            before += int(ends[-1])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(encode, f"id {kind}, part long, place long, n_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH, end_id: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents in sequences of ``length`` ids, one row for each piece.

    Columns: the id under its name, ``start`` (ids of its document before the piece), ``length``, ``doc_tokens`` (with
    the end mark), ``sequence_id``, ``offset`` in the sequence, and ``ids`` as little-endian unsigned 32-bit numbers.
    Null and empty texts are one end mark. Rows that repeat an id are packed each for itself; an empty table gives no
    pieces; other columns are left out. The ids lie in a folder under ``spark.checkpoint.dir`` that the result reads.
    """
    spark = docs.sparkSession
    where = new_run_dir(spark, "packing")
    tokenize(docs, tokenizer, end_id, doc_id, text).write.parquet(where)
    ids = spark.read.parquet(where)
    totals = ids.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = ids.join(F.broadcast(bases), "part").select("id", (F.col("base") + F.col("place")).alias("place"), "n_tokens", "ids")

    # Spark cuts the ids itself, row by row, so no batch of them is copied to Python workers and back
    first, last = F.expr(f"place div {length}"), F.expr(f"(place + n_tokens - 1) div {length}")
    pieces = placed.withColumn("sequence_id", F.explode(F.sequence(first, last)))
    begin = F.greatest(F.col("sequence_id") * length, "place")
    end = F.least((F.col("sequence_id") + 1) * length, F.col("place") + F.col("n_tokens"))
    start, size = begin - F.col("place"), end - begin
    return pieces.select(
        F.col("id").alias(doc_id), start.alias("start"), size.alias("length"), F.col("n_tokens").alias("doc_tokens"), "sequence_id",
        (begin % length).alias("offset"), F.substring("ids", (4 * start + 1).cast("int"), (4 * size).cast("int")).alias("ids"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as pieces of training sequences, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
