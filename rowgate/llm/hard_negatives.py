"""Mine hard negatives: vectors of other labels that are almost as near to an anchor as its positives are.

Components become integers, so every score is exact. Several candidates are packed into one wide integer: their
components, made non-negative by a bias, lie in separate fields that are wide enough for a whole inner product. One
multiplication and addition for each component of an anchor then advances the scores of all of them, and a shift and a
mask take each score out. The wide integers are held in doubles, which are exact up to 2**53 and have the fastest
matrix product.

Anchors and candidates are dealt to blocks by a hash of their id, and each block of anchors meets each block of
candidates in one task. A first round finds the positives; a second one, which knows their scores, the negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgate.workspace import new_run_dir

#: Vectors of a block of anchors and of a block of candidates, on average.
ANCHORS, CANDIDATES = 32_768, 8192
#: Scores that are held at once.
CELLS = 1 << 21
#: Scores must stay below this, so that a hundred times a score is still a long.
LARGEST = 1 << 56


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all integer rows of ``anchors`` with all of ``candidates``, exactly."""
    if not anchors.size or not candidates.size:
        return np.zeros((len(anchors), len(candidates)), np.int64)
    low, bias = int(anchors.min()), int(candidates.min())
    a, c = anchors - low, candidates - bias
    width = (a.shape[1] * int(a.max()) * int(c.max())).bit_length()
    fields = max(1, 53 // max(1, width))
    wide = np.zeros((-(-len(c) // fields), c.shape[1]), np.int64)
    for k in range(fields):
        own = c[k::fields]
        wide[: len(own)] += own << (k * width)
    # beyond 53 bits only integers are exact, with one candidate in each
    found = (a.astype(float) @ wide.T.astype(float)).astype(np.int64) if width <= 53 else a @ wide.T
    out = np.empty((len(a), len(c)), np.int64)
    for k in range(fields):
        own = out[:, k::fields]
        own[:] = found[:, : own.shape[1]] >> (k * width)
        if k < fields - 1:
            own &= (1 << width) - 1
    return out + (low * c.sum(1)) + (bias * anchors.sum(1))[:, None]


def _quantised(rows: DataFrame, scale: int, kind: str) -> DataFrame:
    """Vectors as packed integers: each component times ``scale``, rounded down."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"]
            whole = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
            if len(whole) and np.abs(whole).max() >= 1 << 31:
                raise ValueError("a component is too large to be scored in whole numbers")
            ends = 4 * np.cumsum(np.append(0, vectors.value_lengths().to_numpy(zero_copy_only=False)))
            codes = pa.Array.from_buffers(pa.large_binary(), len(vectors), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(whole.astype("<i4"))])
            yield pa.record_batch([batch["vec_id"], batch["label"], batch["anchor"], codes.cast(pa.binary())], names=["vec_id", "label", "anchor", "codes"])

    return rows.mapInArrow(pack, f"vec_id long, label {kind}, anchor boolean, codes binary")


def _matrix(codes: pa.ChunkedArray, length: int) -> np.ndarray:
    """Packed vectors as rows; a shorter one ends in zeros."""
    out = np.zeros((len(codes), length), np.int64)
    for row, code in zip(out, codes.to_pylist(), strict=True):
        row[: len(code) // 4] = np.frombuffer(code, "<i4")
    return out


def _first_of_equals(rows: pa.Table, most: int) -> pa.Table:
    """Rows by id, each id once. Of equal vectors with one label only the first ``most`` can be among the ``most`` best."""
    rows = rows.sort_by([("vec_id", "ascending"), ("label", "ascending"), ("codes", "ascending")])
    ids = rows["vec_id"].to_numpy()
    rows = rows.filter(pa.array(np.append(True, ids[1:] != ids[:-1])[: len(ids)]))
    seen: dict[tuple, int] = {}
    keep = []
    for key in zip(rows["label"].to_pylist(), rows["codes"].to_pylist(), strict=True):
        seen[key] = seen.get(key, 0) + 1
        keep.append(seen[key] <= most)
    return rows.filter(pa.array(keep, pa.bool_()))


def _scored(anchors: pa.Table, candidates: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """Slices of the anchors with their scores for all candidates."""
    length = max(len(x) // 4 for side in (anchors, candidates) for x in side["codes"].to_pylist())
    a, c = _matrix(anchors["codes"], length), _matrix(candidates["codes"], length)
    if length * int(np.abs(a).max(initial=0)) * int(np.abs(c).max(initial=0)) >= LARGEST:
        raise ValueError("components are too large for exact scores")
    step = max(1, CELLS // len(c))
    for k in range(0, len(a), step):
        yield slice(k, k + step), packed_products(a[k : k + step], c)


def _codes(*labels: pa.ChunkedArray) -> list[np.ndarray]:
    """Labels of any type as numbers, equal ones alike."""
    number: dict = {}
    return [np.array([number.setdefault(x, len(number)) for x in column.to_pylist()], np.int64) for column in labels]


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256,
    vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the best ``negatives`` rows of other labels.

    A score is the inner product of two vectors whose components were multiplied by ``scale`` and rounded down. Higher
    scores come first, ties by smaller id. An anchor's positives are its first ``positives`` other rows of its label. A
    negative's score is at most the positive's and at least ``percent`` per cent of it. Columns: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without an id, a label or a vector take no part, nor do those with a null or non-finite component. Of rows that
    repeat an id, the first by label and vector counts. A shorter vector counts as if it ended in zeros. Pairs without a
    negative give no row; components too large for exact scores are refused. Other columns are left out.
    """
    shown = F.col(f"`{vector}`")
    finite = F.forall(shown, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    spark, where = vectors.sparkSession, new_run_dir(vectors.sparkSession, "negatives")
    usable = vectors.filter(F.col(f"`{vec_id}`").isNotNull() & F.col(f"`{label}`").isNotNull() & shown.isNotNull() & finite)
    kind = vectors.schema[label].dataType.simpleString()
    _quantised(
        usable.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{label}`").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"), shown.cast("array<double>").alias("vector")),
        scale, kind,
    ).write.parquet(where)
    count, asked = spark.read.parquet(where).agg(F.count("*"), F.count_if("anchor")).first()
    blocks, anchor_blocks = -(-count // CANDIDATES) or 1, -(-asked // ANCHORS) or 1

    def dealt(side: DataFrame, own: int, others: int, names: tuple[str, str]) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return side.withColumn(names[0], F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")).withColumn(names[1], F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def anchors() -> DataFrame:
        return spark.read.parquet(where).filter("anchor").drop("anchor")

    def meet(asked: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        everyone = dealt(spark.read.parquet(where).drop("anchor"), blocks, anchor_blocks, ("block", "asked"))
        return dealt(asked, anchor_blocks, blocks, ("asked", "block")).groupBy("asked", "block").cogroup(everyone.groupBy("asked", "block")).applyInArrow(compare, schema)

    def best_positives(asked: pa.Table, found: pa.Table) -> pa.Table:
        out = [np.zeros((3, 0), np.int64)]
        if asked.num_rows and found.num_rows:
            asked, found = _first_of_equals(asked, asked.num_rows), _first_of_equals(found, positives + 1)
            (own, other), ids, found_ids = _codes(asked["label"], found["label"]), asked["vec_id"].to_numpy(), found["vec_id"].to_numpy()
            for part, scores in _scored(asked, found):
                row = np.arange(scores.shape[0])
                open_ones = (own[part, None] == other) & (ids[part, None] != found_ids)
                scores = np.where(open_ones, scores, -LARGEST)
                for _ in range(min(positives, len(found_ids))):
                    at = scores.argmax(1)  # candidates lie by id, so the first of equal scores has the smallest
                    score = scores[row, at]
                    real = score > -LARGEST
                    out.append(np.stack([ids[part][real], found_ids[at[real]], score[real]]))
                    scores[row, at] = -LARGEST
        return pa.table(list(np.concatenate(out, 1)), names=["anchor_id", "positive_id", "positive_score"])

    def best_negatives(asked: pa.Table, found: pa.Table) -> pa.Table:
        out = [np.zeros((5, 0), np.int64)]
        if asked.num_rows and found.num_rows:
            asked, found = _first_of_equals(asked, asked.num_rows), _first_of_equals(found, negatives)
            (own, other), ids, found_ids = _codes(asked["label"], found["label"]), asked["vec_id"].to_numpy(), found["vec_id"].to_numpy()
            pairs = asked["positives"].to_pylist()
            for part, scores in _scored(asked, found):
                mine = pairs[part]
                high = np.array([max(x["positive_score"] for x in each) for each in mine])
                low = np.array([min(x["positive_score"] for x in each) for each in mine])
                row, at = np.nonzero((own[part, None] != other) & (scores <= high[:, None]) & (100 * scores >= percent * low[:, None]))
                score = scores[row, at]
                order = np.lexsort((at, -score, row))
                row, at, score = row[order], at[order], score[order]
                for k in range(positives):
                    has = np.array([len(each) > k for each in mine])
                    limit, other_id = (np.array([each[k][x] if len(each) > k else 0 for each in mine], np.int64) for x in ("positive_score", "positive_id"))
                    fits = np.flatnonzero(has[row] & (score <= limit[row]) & (100 * score >= percent * limit[row]))
                    fits = fits[np.arange(len(fits)) - np.searchsorted(row[fits], row[fits]) < negatives]
                    r = row[fits]
                    out.append(np.stack([ids[part][r], other_id[r], limit[r], found_ids[at[fits]], score[fits]]))
        return pa.table(list(np.concatenate(out, 1)), names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    def first(found: DataFrame, most: int, by: list[str], score: str, tie: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), tie))
        return found.withColumn("rank", rank).filter(F.col("rank") <= most)

    near = meet(anchors(), best_positives, "anchor_id long, positive_id long, positive_score long")
    near = first(near, positives, ["anchor_id"], "positive_score", "positive_id").groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    known = anchors().join(near, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = meet(known, best_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    found = first(found, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id")
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
