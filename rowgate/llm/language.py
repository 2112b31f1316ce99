"""Label the language of each word of a text, and of the text, with a linear-chain conditional random field.

A word's features are its affixes, its letter n-grams and the word itself; learned transitions tie neighbours together,
so a text that switches language is labelled piece by piece. Forward-backward gives each word's probability for every
language, given the whole text. It runs on all words of a slice of texts as one chain that restarts at each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate.llm.words import LETTERS, Words, split_words, text_slices

UNKNOWN = "und"
#: Different labelled texts of each language that the model is fitted on, at most.
TEXTS_PER_LANGUAGE = 60
FEATURES = 1 << 17
AFFIXES = 4
NGRAM = 3


def _features(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of these words: affixes and the word, one row each; then all n-grams, and the first n-gram of each word."""
    start, end = words.starts[which], words.ends[which]
    kinds = [words.range_hashes(start, np.minimum(start + k, end)) + np.uint64(k) for k in range(1, AFFIXES + 1)]
    kinds += [words.range_hashes(np.maximum(end - k, start), end) + np.uint64(AFFIXES + k) for k in range(1, AFFIXES + 1)]
    kinds.append(words.hashes[which] + np.uint64(99))
    many = np.maximum(end - start - NGRAM + 1, 1)
    first = np.cumsum(many) - many
    at = np.repeat(start - first, many) + np.arange(many.sum())
    grams = words.range_hashes(at, np.minimum(at + NGRAM, np.repeat(end, many)))
    size = np.uint64(FEATURES)
    return (np.stack(kinds, 1) % size).astype(np.int64), (grams % size).astype(np.int64), first


def _chain(scores: np.ndarray, opens: np.ndarray, step: np.ndarray, initial: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward messages of each word, and exp(scores). ``opens`` marks the first word of each text.

    The chain is cut into rows that advance together: a first sweep gives each row's transfer matrix, and these give the
    messages that enter the rows.
    """
    n, labels = scores.shape
    width = max(1, int(n**0.5))
    rows = -(-n // width)
    weight = np.ones((rows * width, labels))
    weight[:n] = np.exp(scores - scores.max(1, keepdims=True))
    new = np.ones(rows * width, bool)
    new[:n] = opens
    weight, new = (np.ascontiguousarray(np.swapaxes(x.reshape(rows, width, *x.shape[1:]), 0, 1)) for x in (weight, new))
    transfer = np.broadcast_to(np.eye(labels), (rows, labels, labels)).copy()
    for k in range(width):
        moved = (transfer.reshape(-1, labels) @ step).reshape(transfer.shape)
        fresh = new[k]
        if fresh.any():
            moved[fresh] = transfer[fresh].sum(2, keepdims=True) * initial
        transfer = moved * weight[k][:, None, :]
        transfer /= transfer.sum((1, 2), keepdims=True)
    ahead, back = np.empty((width, rows, labels)), np.empty((width, rows, labels))
    enter, leave = np.ones((rows, labels)), np.ones((rows, labels))
    for r in range(1, rows):
        enter[r] = enter[r - 1] @ transfer[r - 1]
        enter[r] /= enter[r].sum()
    for r in range(rows - 2, -1, -1):
        leave[r] = transfer[r + 1] @ leave[r + 1]
        leave[r] /= leave[r].sum()
    message = enter
    for k in range(width):
        moved = message @ step
        moved[new[k]] = initial
        message = moved * weight[k]
        message /= message.sum(1, keepdims=True)
        ahead[k] = message
    message = leave
    for k in range(width - 1, -1, -1):
        back[k] = message
        coming = message * weight[k]
        message = coming @ step.T
        message[new[k]] = (coming[new[k]] @ initial)[:, None]
        message /= message.sum(1, keepdims=True)
    flat = [np.swapaxes(x, 0, 1).reshape(rows * width, labels)[:n] for x in (ahead, back, weight)]
    return flat[0], flat[1], flat[2]


@dataclass
class LanguageModel:
    """Languages in the order of the weights, weights of hashed features, and log weights of transitions and starts."""

    languages: list[str]
    weights: np.ndarray
    steps: np.ndarray
    starts: np.ndarray

    def scores(self, words: Words, which: np.ndarray) -> np.ndarray:
        fixed, grams, first = _features(words, which)
        out = self.weights[fixed].sum(1)
        if len(first):
            out += np.add.reduceat(self.weights[grams], first, axis=0)
        return out

    def word_probabilities(self, words: Words) -> np.ndarray:
        """Probability of each language for every word, given its text."""
        distinct, example, word = np.unique(words.hashes, return_index=True, return_inverse=True)
        opens = np.zeros(len(word), bool)
        opens[words.first[:-1][words.counts > 0]] = True
        ahead, back, _ = _chain(self.scores(words, example)[word].astype(float), opens, np.exp(self.steps), np.exp(self.starts))
        both = ahead * back
        return both / both.sum(1, keepdims=True)


def letter_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    return split_words(pc.utf8_lower(texts), LETTERS, fold=False)


def _sample(labelled: DataFrame, label: str, text: str, texts_per_language: int) -> pa.Table:
    """So many different texts of each language, or all if it has fewer: those with the smallest hashes."""
    rows = labelled.filter(F.col(text).rlike(r"\p{L}")).select(F.col(label).alias("label"), F.xxhash64(text, F.lit("draw")).alias("draw"), F.col(text).alias("text"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    drawn = rows.select("label", "draw").distinct().withColumn("rank", rank).filter(F.col("rank") <= texts_per_language).drop("rank")
    # a few numbers for each language, so small enough to send to all tasks
    return rows.join(F.broadcast(drawn), ["label", "draw"]).groupBy("label", "draw").agg(F.min("text").alias("text")).orderBy("draw", "label").toArrow()


def fit_language_model(labelled: DataFrame, label: str = "lang", text: str = "text", texts_per_language: int = TEXTS_PER_LANGUAGE, passes: int = 3) -> LanguageModel | None:
    """Fit the field on a bounded sample of different texts with one label each; None if none has a letter.

    Spans of 3 to 60 words of texts of all languages are joined to sequences that switch between them, so that the
    transitions learn what a switch costs.
    """
    sample = _sample(labelled.filter(F.col(label).isNotNull() & F.col(text).isNotNull()), label, text, texts_per_language)
    words = letter_words(sample["text"])
    languages = sorted(set(sample["label"].to_pylist()))
    if not len(words.hashes):
        return None
    code = {x: k for k, x in enumerate(languages)}
    truth = np.array([code[x] for x in sample["label"].to_pylist()])[words.owner]
    n, labels = len(truth), len(languages)
    model = LanguageModel(languages, np.zeros((FEATURES, labels), np.float32), np.zeros((labels, labels)), np.zeros(labels))
    squares = [np.full(x.shape, 1e-2, x.dtype) for x in (model.weights, model.steps, model.starts)]
    random = np.random.default_rng(7)

    def climb(kind: int, target: np.ndarray, slope: np.ndarray, rate: float) -> None:
        squares[kind] += slope**2
        target += rate * slope / np.sqrt(squares[kind])

    for _ in range(passes):
        cuts = np.cumsum(random.integers(3, 60, n // 3 + 2))
        cuts = np.append(0, np.append(cuts[cuts < n], n))
        spans = random.permutation(len(cuts) - 1)
        for part in np.array_split(spans, max(1, len(spans) // 300)):
            which = np.concatenate([np.arange(cuts[s], cuts[s + 1]) for s in part])
            opens = np.zeros(len(which), bool)
            opens[np.cumsum([0, *(cuts[s + 1] - cuts[s] for s in part)])[:-1:20]] = True
            fixed, grams, first = _features(words, which)
            scores = (model.weights[fixed].sum(1) + np.add.reduceat(model.weights[grams], first, axis=0)).astype(float)
            step, initial = np.exp(model.steps), np.exp(model.starts)
            ahead, back, weight = _chain(scores, opens, step, initial)
            both = ahead * back
            both /= both.sum(1, keepdims=True)
            slope = -both
            slope[np.arange(len(which)), truth[which]] += 1
            inner = np.flatnonzero(~opens)
            pairs = ahead[inner - 1][:, :, None] * step * (weight * back)[inner][:, None, :]
            pairs /= pairs.sum((1, 2), keepdims=True)
            moves = -pairs.sum(0)
            np.add.at(moves, (truth[which[inner - 1]], truth[which[inner]]), 1)
            change = np.zeros_like(model.weights)
            for column in fixed.T:
                np.add.at(change, column, slope)
            np.add.at(change, grams, np.repeat(slope, np.diff(np.append(first, len(grams))), axis=0))
            climb(0, model.weights, change, 0.1)
            climb(1, model.steps, moves, 0.1)
            climb(2, model.starts, slope[opens].sum(0), 0.1)
    return model


def label_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` (columns ``keep``, or all) with ``lang_pred`` and ``score``, the mean probability of that language.

    A text that is null or has no letter gets ``und`` and 0, as does every text without a model. Existing columns named
    ``lang_pred`` or ``score`` are replaced. Every row is judged for itself.
    """
    keep = [x for x in (docs.columns if keep is None else keep) if x not in ("lang_pred", "score")]
    judged = text if text in keep else "judged text"  # no text travels twice
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for part in text_slices(batches, judged):
            texts = part[judged]
            names, scores = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
            words = letter_words(texts)
            if model is not None and len(words.hashes):
                sums = np.append(np.zeros((1, len(model.languages))), np.cumsum(model.word_probabilities(words), 0), 0)
                share = np.diff(sums[words.first], axis=0) / np.maximum(words.counts, 1)[:, None]
                best = share.argmax(1)
                plain = pc.fill_null(pc.match_substring_regex(texts, "[A-Za-z]"), False).to_pylist()
                for k in np.flatnonzero(words.counts).tolist():
                    if plain[k] or any(map(str.isalpha, texts[k].as_py())):
                        names[k], scores[k] = model.languages[best[k]], min(1.0, max(0.0, share[k, best[k]]))
            yield pa.record_batch([*(part[x] for x in keep), pa.array(names), pa.array(scores)], names=[*keep, "lang_pred", "score"])

    schema = T.StructType([*(docs.schema[x] for x in keep), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    columns = [F.col(f"`{x}`") for x in keep]
    return docs.select(*columns, *([] if text in keep else [F.col(text).alias(judged)])).mapInArrow(label, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all ids, by checksum, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of all documents, by a model of those that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_language_model(docs.filter(~held_out()))
    labelled = label_languages(docs, model, keep=["doc_id"])
    return labelled.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
