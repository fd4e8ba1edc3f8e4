"""Distributed running aggregates and dense numbering.

A window over one hot group (a user with a third of all orders, a log
partition holding millions of offsets) runs in one task.  These helpers
split each group into chunks of a monotone chunk column, aggregate the
chunks, take the running aggregate over the small chunk table, and finish
with a window per (group, chunk).  The result is exact and every step is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def time_chunk(ts: str | Column, width_seconds: int = 60) -> Column:
    """Chunk of a timestamp: whole ``width_seconds`` periods since the epoch."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(t) / F.lit(width_seconds * 1_000_000))


def running(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    value: str,
    chunk: Column,
    out: str,
    op: str = "sum",
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out`` = running ``op`` of ``value`` per ``group`` in ``order``.

    ``chunk`` must be non-decreasing along ``order`` within a group.  With
    ``inclusive=False`` the current row is left out (null before the first row).

    The rows are shuffled once, by (group, chunk).  One window over that
    shuffle gives each row its running value within the chunk and the chunk's
    total; the totals, one row per chunk, are accumulated per group and
    joined back.  Both branches read the same shuffle output.
    """
    agg = _AGG[op]
    keyed = df.withColumn("_chunk", chunk)
    w_chunk = Window.partitionBy(*group, "_chunk")
    end = 0 if inclusive else -1
    w_rows = w_chunk.orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    windowed = keyed.withColumn("_within", agg(value).over(w_rows)).withColumn("_chunk_total", agg(value).over(w_chunk))
    totals = windowed.groupBy(*group, "_chunk").agg(F.first("_chunk_total").alias("_chunk_total"))
    w_chunks = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*group, "_chunk", agg("_chunk_total").over(w_chunks).alias("_before"))
    joined = windowed.join(before, [*group, "_chunk"], "inner")
    within = F.col("_within")
    if op == "sum":
        total = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(within, F.lit(0))
        if not inclusive:
            total = F.when(F.col("_before").isNotNull() | within.isNotNull(), total)
    else:
        total = F.coalesce(
            F.greatest(F.col("_before"), within) if op == "max" else F.least(F.col("_before"), within),
            F.col("_before"),
            within,
        )
    return joined.withColumn(out, total).drop("_chunk", "_before", "_within", "_chunk_total")


def dense_number(
    df: DataFrame,
    order: str,
    out: str,
    group: Sequence[str] = (),
    chunk_size: int = 1 << 16,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add ``out`` = 1, 2, 3, ... along ``order`` (a BIGINT column), per ``group``.

    Rows are counted per chunk of ``order``; the offset of a chunk is the
    running sum of the counts before it, so no window runs over all rows.
    Rows without a value in ``order`` come last.
    """
    keyed = df.withColumn("_chunk", F.floor(F.coalesce(F.col(order), F.lit(2**63 - 1)) / F.lit(chunk_size)))
    counts = keyed.groupBy(*group, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_chunk", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_base"))
    joined = keyed.join(offsets, [*group, "_chunk"], "inner")
    w_rows = Window.partitionBy(*group, "_chunk").orderBy(order, *tiebreak)
    return joined.withColumn(out, F.col("_base") + F.row_number().over(w_rows)).drop("_chunk", "_base")
