"""Running values that conditions guard, such as stock that an order takes only if enough is left.

Whether an event changes the value depends on all earlier ones of its group, so a running sum does not do, and the events
of a hot group must not all be worked through in one task.  They are cut into chunks of time: each chunk's amounts are packed
into arrays, one task per group passes over these and notes the value at which each chunk starts, and then all chunks are
worked through at the same time.  Most packed chunks are passed over at once, as all of their events or none apply.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAST, MOST = -(1 << 63), (1 << 63) - 1


def closing_value(value: int, needs: np.ndarray, takes: np.ndarray) -> int:
    """The value after events in order, each of which takes its amount if the value is at least its need."""
    if not len(takes):
        return value
    if len(takes) > 32 and abs(value) < 1 << 61 and np.abs(takes.astype(float)).sum() < 1 << 61:
        taken = np.cumsum(takes)
        if (value - taken + takes >= needs).all():
            return value - int(taken[-1])
        if (value < needs).all():
            return value
    for need, take in zip(needs.tolist(), takes.tolist()):
        if value >= need and LEAST <= value - take <= MOST:
            value -= take
    return value


def _chunk_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group, value = object(), None
    for batch in batches:
        starts = []
        needs, takes = (batch[x].values.to_numpy() for x in ("_needs", "_takes"))
        ends = batch["_takes"].offsets.to_pylist()
        for own, start, first, end in zip(batch["_group"].to_pylist(), batch["_start"].to_pylist(), ends, ends[1:]):
            if own != group:
                group, value = own, start
            starts.append(value)
            if value is not None:
                value = closing_value(value, needs[first:end], takes[first:end])
        yield pa.RecordBatch.from_arrays([batch["_group"], batch["_chunk"], pa.array(starts, pa.int64())], ["_group", "_chunk", "_start"])


def guarded_fold(
    events: DataFrame, group: str, order: Sequence[str], chunk: Column, start: Column, need: Column, take: Column
) -> DataFrame:
    """Add ``before``, ``applied`` and ``after`` to the events of each ``group`` in ``order``.

    A group's value is ``start`` at first (equal on all its rows).  An event applies if the value is at least ``need``, or
    ``need`` is null, and takes ``take`` from the value, which must still fit 64 bits; with a null ``take`` it never
    applies.  A null ``start`` stays null, and nothing applies.  ``order`` tells the group's events apart, and ``chunk``
    never decreases along it.
    """
    columns = events.columns
    amounts = [F.coalesce(need.cast("bigint"), F.lit(LEAST)).alias("_need"), take.cast("bigint").alias("_take")]
    placed = events.withColumn("_chunk", chunk.cast("bigint"))
    keyed = placed.select("*", F.col(group).alias("_group"), start.cast("bigint").alias("_start"), *amounts)
    moves = F.sort_array(F.collect_list(F.when(F.col("_take").isNotNull(), F.struct(*order, "_need", "_take")))).alias("_moves")
    packed = keyed.groupBy("_group", "_chunk").agg(F.first("_start").alias("_start"), moves)
    packed = packed.select("_group", "_chunk", "_start", F.col("_moves._need").alias("_needs"), F.col("_moves._take").alias("_takes"))
    packed = packed.repartition("_group").sortWithinPartitions("_group", "_chunk")
    starts = packed.mapInArrow(_chunk_starts, "_group string, _chunk bigint, _start bigint")

    # A chunk's start precedes its events, whose amounts are worked out after the shuffle.
    heads = starts.withColumnRenamed("_group", group).withColumn("_head", F.lit(True))
    rows = placed.withColumn("_head", F.lit(False)).unionByName(heads, allowMissingColumns=True)
    clustered = rows.repartition(group, "_chunk").sortWithinPartitions(group, "_chunk", F.desc("_head"), *order).select("*", *amounts)
    added = T.StructType.fromDDL("before bigint, applied boolean, after bigint")
    schema = T.StructType([*events.schema.fields, *added.fields])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value = None
        for batch in batches:
            before, applied, after, kept = [], [], [], []
            for row, (head, start, need, take) in enumerate(zip(*(batch[x].to_pylist() for x in ("_head", "_start", "_need", "_take")))):
                if head:
                    value = start
                    continue
                kept.append(row)
                before.append(value)
                ok = value is not None and take is not None and value >= need and LEAST <= value - take <= MOST
                value = value - take if ok else value
                applied.append(ok)
                after.append(value)
            own = batch.select(columns).take(pa.array(kept, pa.int64()))
            made = [pa.array(before, pa.int64()), pa.array(applied, pa.bool_()), pa.array(after, pa.int64())]
            yield pa.RecordBatch.from_arrays([*own.columns, *made], [*columns, *added.names])

    return clustered.mapInArrow(work, schema)
