"""Tables that are replaced as a whole while others read them.

A version is written to a folder of its own, and then a row of the table's manifest names it.  The manifest row appears by
one rename, so a reader finds the version before or the version after, and keeps the files that it started to read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.plans.outputs import read_if_exists
from orderflow.session import write_table


def current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest published version of a table, or None before the first."""
    manifest = read_if_exists(spark, f"{path}/manifest")
    last = manifest and manifest.orderBy(F.desc("number")).first()
    return spark.read.parquet(f"{path}/{last['folder']}") if last else None


def publish(table: DataFrame, path: str) -> DataFrame:
    """Make ``table`` the newest version; it may be computed from the one before."""
    spark = table.sparkSession
    folder = f"version-{uuid.uuid4().hex}"
    written = write_table(table, f"{path}/{folder}")
    manifest = read_if_exists(spark, f"{path}/manifest")
    last = manifest.agg(F.max("number")).first()[0] if manifest else 0
    spark.createDataFrame([(last + 1, folder)], "number bigint, folder string").coalesce(1).write.mode("append").parquet(f"{path}/manifest")
    return written
