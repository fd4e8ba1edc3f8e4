"""A count-min prefilter for keys that occur in several rows.

Each task counts the keys of its rows in a sketch with one wide row of cells, which it sends as the list of cells hit (a
cell hit more often in one batch is sent twice, which is enough to be counted as repeated). Cells are merged by segment.
As different keys may share a cell, a merged count is never below a key's true count, so no repeated key is missed.
Cells counted twice or more are folded into a bitmap, sized by their number, that every task can hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from .words import distinct, mixed

#: Bits that stand for each repeated cell, and the bitmap's size for each: about one other key in 2,000 passes.
PROBES = 8
BITS_PER_CELL = 16
#: The most bits of a filter, enough for 268 million repeated keys.
FILTER_BITS = 1 << 32

_WIDE = np.uint64(32)
_LOW = np.uint64(2**32 - 1)


class RepeatFilter:
    """Answers whether keys may occur more than once; never says no to one that does."""

    def __init__(self, bitmap: np.ndarray, starts: np.ndarray):
        """`starts` holds the first bit of each segment and, last, the end."""
        self.bitmap, self.starts = bitmap, starts

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        segment = segment_of(keys, len(self.starts) - 1).astype(np.int64)
        base, slots = self.starts[segment], np.diff(self.starts).astype(np.uint64)[segment]
        maybe = np.arange(len(keys))
        for probe in range(PROBES):
            place = base[maybe] + slot_of(keys[maybe], slots[maybe], probe)
            maybe = maybe[(self.bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1]
        out = np.zeros(len(keys), dtype=bool)
        out[maybe] = True
        return out


def segment_of(keys: np.ndarray, segments: int) -> np.ndarray:
    return ((keys >> _WIDE) * np.uint64(segments)) >> _WIDE


def slot_of(keys: np.ndarray, slots: np.ndarray | np.uint64, probe: int) -> np.ndarray:
    """One of the bits that stand for a cell, which is the lower half of a key."""
    return (((mixed(keys & _LOW, probe) >> _WIDE) * slots) >> _WIDE).astype(np.int64)


def repeat_filter(rows: DataFrame, keys_of: Callable[..., np.ndarray], filter_bits: int = FILTER_BITS) -> Broadcast:
    """The filter for the keys that `keys_of` yields for the columns of each row, as a broadcast `RepeatFilter`.

    A row's repeated keys count once. The filter grows with the number of repeated keys. `filter_bits` bounds what is sent to
    the driver and to the tasks; with more repeated keys than fit, the filter passes more keys, but still every repeated one.
    """
    spark = rows.sparkSession
    segments = max(64, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    most = max(8, filter_bits // segments // 8 * 8)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for i in range(len(batch)):
                found.append(distinct(keys_of(*(column[i].as_py() for column in batch.columns))))
                size += len(found[-1])
                if size > 2_000_000 or i == len(batch) - 1:
                    keys, found, size = np.concatenate(found), [], 0
                    yield cells(keys)

    def cells(keys: np.ndarray) -> pa.RecordBatch:
        keys.sort()
        third = np.zeros(len(keys), dtype=bool)
        third[2:] = keys[2:] == keys[:-2]
        keys = keys[~third]
        ends = np.searchsorted(segment_of(keys, segments), np.arange(segments + 1, dtype=np.uint64))
        low = (keys & _LOW).astype(np.uint32)
        filled = np.flatnonzero(np.diff(ends))
        return pa.RecordBatch.from_pydict(
            {"segment": pa.array(filled, pa.int32()), "cells": pa.array([low[ends[s] : ends[s + 1]].tobytes() for s in filled], pa.binary())}
        )

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        low = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.uint32) for x in table["cells"]]))
        repeated = distinct(low[1:][low[1:] == low[:-1]]).astype(np.uint64)
        slots = min(most, max(8, len(repeated) * BITS_PER_CELL))
        bits = np.zeros(slots, dtype=bool)
        for probe in range(PROBES):
            bits[slot_of(repeated, np.uint64(slots), probe)] = True
        return pa.table({"segment": pa.array([key[0].as_py()], pa.int32()), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    merged = rows.mapInArrow(sketch, "segment int, cells binary").groupBy("segment").applyInArrow(merge, "segment int, bits binary")
    parts = [b"\0"] * segments
    for segment, bits in merged.toLocalIterator():
        parts[segment] = bytes(bits)
    starts = np.cumsum([0, *(8 * len(part) for part in parts)])
    return spark.sparkContext.broadcast(RepeatFilter(np.frombuffer(b"".join(parts), dtype=np.uint8), starts))
