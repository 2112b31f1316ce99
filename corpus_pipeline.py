"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes the documents that the one before has kept and returns those it keeps, with the same columns; the last
returns pieces of sequences. Between stages the documents are written as Parquet and read again, so a lost executor
costs no more than its own tasks.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm.decontamination import find_contamination
from rowgate.llm.language import UNKNOWN, fit_language_model, label_languages
from rowgate.llm.near_duplicates import near_duplicates
from rowgate.llm.packing import pack
from rowgate.llm.personal_data import find_personal_data, redact
from rowgate.workspace import join, new_run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without any word to tell a language by; a missing language is filled in if other texts are labelled."""
    model = fit_language_model(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    labelled = label_languages(docs.select(COLUMNS), model)
    return labelled.filter(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def _with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a key for each row, as ids may be missing or repeat. They are stored, so keys stay when a task runs again."""
    where = new_run_dir(spark, "rows")
    docs.select(COLUMNS).withColumn("row_key", F.monotonically_increasing_id()).write.parquet(where)
    return spark.read.parquet(where)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, only the row with the smallest id stays; rows without an id come last."""
    rows = _with_row_keys(spark, docs)
    groups = near_duplicates(rows, doc_id="row_key").select("row_key", "component_id")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = rows.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(F.min_by("row_key", rank).alias("row_key"))
    others = rows.select("row_key").join(first, "row_key", "left_anti")
    return rows.join(others, "row_key", "left_anti").select(COLUMNS)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of benchmark items."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = _with_row_keys(spark, docs)
    found = find_contamination(rows, items, doc_id="row_key").filter("contaminated").select("row_key")
    return rows.join(found, "row_key", "left_anti").select(COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    found = find_personal_data(docs.select(COLUMNS)).withColumn("text", redact(F.col("text"), F.col("spans")))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of one length."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_documents),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; their tables lie under ``spark.checkpoint.dir``."""
    where = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(join(where, name))
        docs = spark.read.parquet(join(where, name))
    return docs
