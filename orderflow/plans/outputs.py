"""Idempotent writes of job outputs to the shared folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_new(messages: DataFrame, log_dir: str, identity: Sequence[str]) -> int:
    """Append the messages whose ``identity`` is not yet in the log folder.

    A rerun over the same input therefore appends nothing.  Returns the
    number of rows appended.
    """
    spark = messages.sparkSession
    existing = read_if_exists(spark, log_dir)
    fresh = messages
    if existing is not None:
        fresh = messages.join(existing.select(*identity).distinct(), list(identity), "left_anti")
    fresh = fresh.persist()
    try:
        n = fresh.count()
        if n:
            fresh.write.mode("append").parquet(log_dir)
    finally:
        fresh.unpersist()
    return n
