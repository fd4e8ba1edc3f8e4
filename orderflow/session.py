"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "orderflow") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in _LOCAL_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a fresh temporary folder; a cluster must name one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="orderflow-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/orderflow-runs/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back, so that later
    stages start from the written files instead of recomputing the lineage.

    Logs and tables repeat names, keys and documents, which zstd stores in about half the room of the default codec."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet``.

    The message logs, whose rows are parsed one by one, are spread over the
    cluster's cores when their files yield too few splits (see :func:`spread`).
    """
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    return spread(df, "partition", "offset") if name in LOGS else df


LOGS = ("order_log", "verdict_log")


def spread(df: DataFrame, *cluster_by: str) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A large table is read in many splits and is returned as is.  A small file
    with a single row group is one split, and the per-row decoding after it
    would run in one task; such scans are redistributed first, hashed on
    ``cluster_by`` (a log's record identity) so that removing repeated
    records afterwards needs no second shuffle.
    """
    if few_splits(df):
        cores = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(cores, *cluster_by) if cluster_by else df.repartition(cores)
    return df


def few_splits(df: DataFrame) -> bool:
    """Whether a scan leaves half of the cluster's cores idle."""
    return df.rdd.getNumPartitions() * 2 <= df.sparkSession.sparkContext.defaultParallelism
