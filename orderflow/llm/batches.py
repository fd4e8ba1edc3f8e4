"""Running numpy code over Arrow batches of rows inside Spark tasks."""

from __future__ import annotations

import gc
import sys
from collections.abc import Callable, Iterable, Iterator
from types import ModuleType

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def map_rows(df: DataFrame, function: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Rows that `function` returns for each row of `df`, whose columns it takes in order.

    The output is cut into batches of a bounded size, however many rows a batch of input yields.
    """
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for row in zip(*(values(column) for column in batch.columns)):
                for made in function(*row):
                    out.append(made)
                    size += 64 + sum(len(x) * (32 if isinstance(x, list) else 1) for x in made if isinstance(x, (bytes, str, list)))
                    if size > 16_000_000:
                        yield record_batch(out, arrow)
                        out, size = [], 0
            if out:
                yield record_batch(out, arrow)

    return df.mapInArrow(run, schema)


def texts(docs: DataFrame) -> DataFrame:
    """doc_id and text, the text as its UTF-8 bytes."""
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"))


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps: it does so once the driver has collected what names them."""
    gc.collect()
    spark._jvm.System.gc()


def values(column: pa.Array) -> Iterator:
    """The column's values one by one, without a Python list of all of them."""
    return (column[i].as_py() for i in range(len(column)))


def kept_by_worker(name: str, make: Callable[[], object]) -> object:
    """What `make` returns, made once per Python worker: later tasks of the worker find it again.

    This package is sent anew with every task, so its own variables don't last.
    """
    kept = sys.modules.setdefault("orderflow_worker", ModuleType("orderflow_worker")).__dict__
    return kept[name] if name in kept else kept.setdefault(name, make())


def groups(column: pa.Array, most: int) -> Iterator[list[bytes]]:
    """The column's texts, null as empty, in lists that end once they hold `most` bytes."""
    held, size = [], 0
    for value in values(column):
        held.append(value or b"")
        size += len(held[-1])
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
