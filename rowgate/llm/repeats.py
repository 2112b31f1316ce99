"""Find values that occur more than once in a whole corpus and report them to the texts that hold them.

A slice of texts gives many 64-bit values: hashes of word runs, or members of shingle sets. One row per slice and
bucket carries them packed, so a shuffle moves a few bytes for each value instead of a row. A value that occurs twice
in one slice is known to repeat there and travels once, without its places; so a value that half of all texts hold
costs a bucket one entry per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rowgate.llm.words import mix, text_slices

#: Gives a slice's rows to keep, the values of all its texts, and where each text's values start; then, if the values are
#: hashes, maybe an independent second hash for each, by which they are dealt to buckets.
SliceValues = Callable[[pa.RecordBatch], tuple[pa.RecordBatch | np.ndarray, ...]]

_PACKED = "slice long, bucket int, hashes binary, places binary, known binary, rows binary"


def to_planes(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each value, byte by byte, so that equal high bytes lie together."""
    return values.view(np.uint8).reshape(len(values), values.itemsize)[:, :width].T.tobytes()


def from_planes(data: bytes, width: int, dtype: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], np.dtype(dtype).itemsize), np.uint8)
    out[:, :width] = planes.T
    return out.reshape(-1).view(dtype)


def _to_bytes(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _from_bytes(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def mark_repeated(docs: DataFrame, values: SliceValues, kept: str, text: str = "text", hash_bytes: int = 8) -> DataFrame:
    """The rows that ``values`` keeps of each slice, with the indices of their repeated values.

    ``kept`` is their schema as DDL text. The added column ``repeated`` holds little-endian 32-bit indices into the
    text's own values. Two values count as equal if their bucket and their ``hash_bytes`` lowest bytes are. Fewer than 8
    bytes are for callers to whom a value wrongly marked does no harm.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, part in enumerate(text_slices(batches, text)):
            rows, found, first, *second = values(part)
            deal = second[0] if second else mix(found)
            order = np.argsort(found, kind="stable")
            ordered = found[order]
            new = np.ones(len(found), bool)
            new[1:] = ordered[1:] != ordered[:-1]
            group = np.flatnonzero(new)
            size = np.diff(np.append(group, len(found)))
            once = group[size == 1]
            several = order[group[size > 1]]
            known = found[several]
            mask = np.ones(len(found), bool)
            mask[order[once]] = False
            here = np.flatnonzero(mask).astype(np.uint32)  # places of what repeats in the slice
            places = np.sort(order[once])
            single = found[places]
            out = []
            by, known_by = (deal[x] % np.uint64(buckets) for x in (places, several))
            to, known_to = np.argsort(by, kind="stable"), np.argsort(known_by, kind="stable")
            cuts, known_cuts = (np.searchsorted(x[y], np.arange(buckets + 1)) for x, y in ((by, to), (known_by, known_to)))
            for b in range(buckets):
                mine, also = to[cuts[b] : cuts[b + 1]], known_to[known_cuts[b] : known_cuts[b + 1]]
                if len(mine) or len(also):
                    gaps = np.diff(places[mine], prepend=0).astype(np.uint32)
                    out.append((task + number, b, to_planes(single[mine], hash_bytes), to_planes(gaps, 4), to_planes(known[also], hash_bytes), None))
            rows = rows.append_column("first_value", pa.array(first[:-1], pa.int64()))
            out.append((task + number, number % buckets, b"", here.tobytes(), b"", _to_bytes(rows)))
            yield _batch(out)

    def find(bucket: pa.Table) -> pa.Table:
        out, hashes, sizes, whose, places = [], [], [], [], []
        for row in bucket.to_pylist():
            if row["rows"] is not None:
                out.append((row["slice"], 0, b"", row["places"], b"", row["rows"]))
                continue
            own = from_planes(row["hashes"], hash_bytes, np.uint64)
            known = from_planes(row["known"], hash_bytes, np.uint64)
            hashes += [own, known, known]  # what repeats in its slice counts as two
            sizes.append((len(own), 2 * len(known)))
            whose.append(row["slice"])
            places.append(np.cumsum(from_planes(row["places"], 4, np.uint32), dtype=np.uint32))
        if hashes:
            every = np.concatenate(hashes)
            order = np.argsort(every)
            same = every[order[1:]] == every[order[:-1]]
            again = np.zeros(len(every), bool)
            again[order[1:][same]] = True
            again[order[:-1][same]] = True
            at = 0
            for (own, known), part, place in zip(sizes, whose, places, strict=True):
                if len(hit := place[again[at : at + own]]):
                    out.append((part, 0, b"", hit.tobytes(), b"", None))
                at += own + known
        return pa.Table.from_batches([_batch(out)])

    def give_back(part: pa.Table) -> pa.Table:
        rows = next(_from_bytes(x) for x in part["rows"].to_pylist() if x is not None)
        places = np.sort(np.concatenate([np.frombuffer(x, np.uint32) for x in part["places"].to_pylist()]).astype(np.int64))
        first = rows["first_value"].to_numpy()
        cuts = np.append(np.searchsorted(places, first), len(places))
        found = [(places[a:b] - f).astype("<u4").tobytes() for a, b, f in zip(cuts[:-1], cuts[1:], first, strict=True)]
        return rows.drop_columns("first_value").append_column("repeated", pa.array(found, pa.binary()))

    packed = docs.mapInArrow(pack, _PACKED)
    marked = packed.groupBy("bucket").applyInArrow(find, _PACKED)
    return marked.groupBy("slice").applyInArrow(give_back, f"{kept}, repeated binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"slice": pa.int64(), "bucket": pa.int32(), "hashes": pa.binary(), "places": pa.binary(), "known": pa.binary(), "rows": pa.binary()}
    columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
    return pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds.values(), strict=True)], names=list(kinds))
