"""Approximate nearest neighbours by largest inner product, with balanced posting lists.

A bounded sample of the vectors is halved again and again at the median of its widest direction, which gives cells of
equal size. Spark deals a larger sample to these cells and halves each further, until there is a cluster for every
``LIST_SIZE`` vectors of the table; their means are the centroids. So the lists grow in number, not in length. Every
vector joins the list of its nearest centroid and, near a boundary, also those that are almost as near. A graph over the
centroids finds the lists of a vector or query; a query reads the lists whose distance is within a ratio of the nearest
one's. Long lists are dealt into parts, so that copies of one vector don't pile up in a task.

Largest inner product becomes smallest distance by one more coordinate, which gives all vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowgate.workspace import new_run_dir

#: Most vectors that the cells are fitted on, and vectors to a cell's centroid then.
SAMPLE, CELL_SIZE = 40_000, 256
#: Vectors to a list, and how many of them its centroid is fitted on.
LIST_SIZE, SEEDS = 256, 64
#: Most lists, as all tasks hold their centroids; with more than 50 million vectors the lists grow longer.
MOST_LISTS = 200_000
#: Lists that a vector may join, and how much farther than the nearest they may be.
REPLICAS, REPLICA_RATIO = 4, 1.15
#: Lists that a query reads at most, and how much farther than the nearest they may be.
PROBES, PROBE_RATIO = 48, 1.6
#: Vectors of a list that one task compares at once.
PART_SIZE = 20_000


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(lengths := column.value_lengths().unique()) > 1:
        raise ValueError(f"vectors of different lengths can't be compared: {lengths.to_pylist()[:5]}")
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def balanced_centroids(vectors: np.ndarray, list_size: int) -> np.ndarray:
    """Means of clusters of about ``list_size`` vectors, each once."""
    work, out = [vectors], []
    while work:
        own = work.pop()
        if len(own) <= 1.5 * list_size:
            out.append(own.mean(0))
            continue
        centred = own - own.mean(0)
        direction = centred[np.argmax((centred**2).sum(1))]
        for _ in range(5):
            direction = centred.T @ (centred @ direction)
            direction /= np.linalg.norm(direction) or 1.0
        order = np.argsort(centred @ direction, kind="stable")
        work += [own[order[: len(own) // 2]], own[order[len(own) // 2 :]]]
    return np.unique(np.array(out), axis=0)


@dataclass
class CentroidGraph:
    """Centroids, each linked to its nearest ones; a search walks the links from evenly spread entry points."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, spark: SparkSession, centroids: np.ndarray, degree: int = 24) -> CentroidGraph:
        sent, squares = spark.sparkContext.broadcast(centroids), (centroids**2).sum(1)

        def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for a in range(0, whole.num_rows, 200):
                    own = whole["id"].slice(a, 200)
                    far = squares - 2 * sent.value[own.to_numpy()] @ sent.value.T
                    near = np.argpartition(far, min(degree, len(squares) - 1), 1)[:, : degree + 1]
                    yield pa.record_batch([own, pa.array(near.tolist(), pa.list_(pa.int32()))], names=["id", "near"])

        rows = spark.range(0, len(centroids), 1, -(-len(centroids) // 2000)).mapInArrow(link, "id long, near array<int>").toArrow().sort_by("id")
        count = max(1, int(2 * len(centroids) ** 0.5))
        return cls(centroids, np.array(rows["near"].to_pylist()), np.unique(np.linspace(0, len(centroids) - 1, count).astype(int)))

    def search(self, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``most`` near centroids of each vector, nearest first, and their distances (infinite where there are fewer)."""
        rows, own, squares = np.arange(len(vectors)), (vectors**2).sum(1)[:, None], (self.centroids**2).sum(1)
        far = own - 2 * vectors @ self.centroids[self.entries].T + squares[self.entries]
        at, walked = np.broadcast_to(self.entries, far.shape), np.zeros(far.shape, bool)
        for _ in range(most + 8):
            open_ones = np.where(walked, np.inf, far)
            next_one = open_ones.argmin(1)
            if np.isinf(open_ones[rows, next_one]).all():
                break
            walked[rows, next_one] = True
            to = self.links[at[rows, next_one]]
            there = own - 2 * np.einsum("nd,nkd->nk", vectors, self.centroids[to]) + squares[to]
            at, far, walked = np.hstack([at, to]), np.hstack([far, there]), np.hstack([walked, np.zeros(to.shape, bool)])
            # of a centroid found again the earlier entry stays, which knows whether it was walked
            order = np.argsort(at, 1, kind="stable")
            at, far, walked = (np.take_along_axis(x, order, 1) for x in (at, far, walked))
            far[:, 1:][at[:, 1:] == at[:, :-1]] = np.inf
            if far.shape[1] > (width := most + 24):
                near = np.argpartition(far, width, 1)[:, :width]
                at, far, walked = (np.take_along_axis(x, near, 1) for x in (at, far, walked))
        order = np.argsort(far, 1, kind="stable")[:, :most]
        return np.take_along_axis(at, order, 1), np.sqrt(np.maximum(0, np.take_along_axis(far, order, 1)))


def _usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Rows with a vector that has a direction: not null, no null or non-finite part, not all zero."""
    parts = F.col(vector)
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(parts.isNotNull() & finite & F.exists(parts, lambda x: x != 0))
    squares = F.aggregate(parts, F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    return rows.select(F.col(vec_id).alias("vec_id"), parts.alias("vector"), squares.alias("square"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest found of each query: (query_id, rank, vec_id, score), ties to the smaller id.

    Nearness is the inner product in double precision. A query's own id is no candidate. Vectors that are null, all zero
    or hold a null or non-finite part take no part, neither do vectors without an id; all others must have one length.
    Copies of a vector are candidates each; rows that repeat an id and a vector count once. Fewer than ``k`` candidates
    are all returned. The vectors and the numbers of their lists lie under ``spark.checkpoint.dir``; the result reads them.
    """
    spark = vectors.sparkSession
    rows, asked = (_usable(x, vec_id, vector).filter("vec_id is not null") for x in (vectors, queries))
    n, longest = rows.agg(F.count("*"), F.max("square")).first()
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))
    sample = rows.filter(draw < int(SAMPLE / max(n, 1) * (1 << 30)) + 1).orderBy(draw).limit(SAMPLE).select("vector", "square").toArrow()
    if not n or not sample.num_rows:
        return spark.createDataFrame([], f"query_id {vectors.schema[vec_id].dataType.simpleString()}, rank int, vec_id {vectors.schema[vec_id].dataType.simpleString()}, score double")

    def lifted(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        own = batch["square"].to_numpy()
        return np.column_stack([_matrix(batch["vector"]), np.sqrt(np.maximum(0, longest - own))])

    cells = spark.sparkContext.broadcast(balanced_centroids(lifted(sample), CELL_SIZE))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(a, 2000) for a in range(0, whole.num_rows, 2000)):
                vectors = lifted(batch)
                cell = ((cells.value**2).sum(1) - 2 * vectors @ cells.value.T).argmin(1)
                yield pa.record_batch([pa.array(cell, pa.int32()), pa.array(list(vectors), pa.list_(pa.float64()))], names=["cell", "vector"])

    def halve(cell: pa.Table) -> pa.Table:
        return pa.table([pa.array(list(balanced_centroids(_matrix(cell["vector"]), SEEDS)), pa.list_(pa.float64()))], names=["centroid"])

    lists = min(MOST_LISTS, -(-n // LIST_SIZE))
    seeds = rows.filter(F.pmod(F.xxhash64("vec_id", F.lit("seed")), F.lit(1 << 30)) < int(lists * SEEDS / n * (1 << 30)) + 1).select("vector", "square").distinct()
    found = seeds.mapInArrow(deal, "cell int, vector array<double>").groupBy("cell").applyInArrow(halve, "centroid array<double>").toArrow()
    centroids = _matrix(found["centroid"]) if found.num_rows else cells.value
    graph = spark.sparkContext.broadcast(CentroidGraph.build(spark, np.unique(centroids, axis=0)))
    kind, vector_kind = (rows.schema[x].dataType.simpleString() for x in ("vec_id", "vector"))

    def join_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(a, 2000) for a in range(0, whole.num_rows, 2000)):
                near, far = graph.value.search(lifted(batch), REPLICAS)
                joins = far <= REPLICA_RATIO * far[:, :1] + 1e-9
                ends = np.cumsum(np.append(0, joins.sum(1)))
                yield pa.record_batch([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(near[joins], pa.int32())), batch["vec_id"], batch["vector"]], names=["lists", "vec_id", "vector"])

    where = new_run_dir(spark, "neighbours")
    rows.mapInArrow(join_lists, f"lists array<int>, vec_id {kind}, vector {vector_kind}").write.parquet(where)
    postings = spark.read.parquet(where).select(F.explode("lists").alias("list"), "vec_id", "vector")
    sizes = {x[0]: x[1] for x in postings.groupBy("list").count().collect()}  # one row for each centroid
    parts = {x: -(-size // PART_SIZE) for x, size in sizes.items()}
    length = np.array([sizes.get(x, 0) for x in range(len(graph.value.centroids))])

    def choose_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(a, 2000) for a in range(0, whole.num_rows, 2000)):
                own = np.column_stack([_matrix(batch["vector"]), np.zeros(batch.num_rows)])
                own *= (longest / np.maximum(batch["square"].to_numpy(), 1e-300))[:, None] ** 0.5  # a query's length doesn't matter
                lists, far = graph.value.search(own, len(length) if n < 4 * k * REPLICAS else PROBES)
                held = np.cumsum(length[lists], 1) - length[lists]
                row, place = np.nonzero(((far <= PROBE_RATIO * far[:, :1]) | (held <= REPLICAS * (k + 1))) & np.isfinite(far))
                out = [(int(x), part, r) for r, x in zip(row.tolist(), lists[row, place].tolist(), strict=True) for part in range(parts.get(x, 0))]
                take = pa.array([x[2] for x in out], pa.int64())
                yield pa.record_batch([pa.array([x[0] for x in out], pa.int32()), pa.array([x[1] for x in out], pa.int32()), *(batch[x].take(take) for x in ("vec_id", "vector"))], names=["list", "part", "vec_id", "vector"])

    split = F.create_map(*(F.lit(x) for pair in parts.items() if pair[1] > 1 for x in pair)) if max(parts.values()) > 1 else None
    count = F.lit(1) if split is None else F.coalesce(split[F.col("list")], F.lit(1))
    dealt = postings.select("list", F.pmod(F.xxhash64("vec_id"), count).cast("int").alias("part"), "vec_id", "vector")
    wanted = asked.mapInArrow(choose_lists, f"list int, part int, vec_id {kind}, vector {asked.schema['vector'].dataType.simpleString()}")

    def compare(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        out = []
        if candidates.num_rows and wanted.num_rows:
            ids, found = candidates["vec_id"].to_numpy(), _matrix(candidates["vector"])
            asked_ids = wanted["vec_id"].to_numpy()
            for a in range(0, wanted.num_rows, 500):
                scores = _matrix(wanted["vector"].slice(a, 500)) @ found.T
                scores[asked_ids[a : a + 500, None] == ids] = -np.inf
                least = np.partition(scores, -min(k, len(ids)), 1)[:, -min(k, len(ids))]
                row, at = np.nonzero((scores >= least[:, None]) & np.isfinite(scores))
                order = np.lexsort((ids[at], -scores[row, at], row))
                row, at = row[order], at[order]
                first = np.searchsorted(row, row)
                kept = np.arange(len(row)) - first < k
                out.append((asked_ids[a + row[kept]], ids[at[kept]], scores[row[kept], at[kept]]))
        joined = [np.concatenate(x) for x in zip(*out, strict=True)] or [[], [], []]
        kinds = (wanted["vec_id"].type, candidates["vec_id"].type, pa.float64())
        return pa.table({name: pa.array(x, t) for name, x, t in zip(("query_id", "vec_id", "score"), joined, kinds, strict=True)})

    found = dealt.groupBy("list", "part").cogroup(wanted.groupBy("list", "part")).applyInArrow(compare, f"query_id {kind}, vec_id {kind}, score double")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest of all other embeddings for every one whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
