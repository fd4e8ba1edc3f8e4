"""Audits of dumped logs: copies, offset gaps, late records, quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.prefix import running
from orderflow.sources.logs import distinct_records

DAY_SECONDS = 86_400


def dedupe_log(raw: DataFrame) -> DataFrame:
    """One row per message: records equal in key (nulls equal), value and
    timestamp are copies; the copy with the least (partition, offset) stays."""
    records = distinct_records(raw)
    grouped = records.groupBy("key", "value", "timestamp").agg(
        F.min(F.struct("partition", "offset")).alias("_first"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.select(
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("offset"),
        "key",
        F.col("timestamp").alias("ts"),
        "copies",
        "value",
    )


def offset_audit(raw: DataFrame, log: str) -> DataFrame:
    """Per partition: rows, distinct offsets, range, missing and repeated offsets."""
    per = raw.groupBy("partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("offset").alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    return per.select(
        F.lit(log).alias("log"),
        "partition",
        "rows",
        "records",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("rows") - F.col("records")).alias("repeated_rows"),
    )


def late_records(raw: DataFrame, log: str, lateness_seconds: int = DAY_SECONDS, chunk: int = 1 << 16) -> DataFrame:
    """Records more than ``lateness_seconds`` behind the newest timestamp seen
    earlier in their partition.

    A log partition can hold a large share of the log, so the running maximum
    is taken per chunk of offsets and then per row within a chunk.
    """
    records = distinct_records(raw).select("partition", "offset", F.col("timestamp").alias("ts"))
    with_prior = running(
        records,
        group=["partition"],
        order=["offset"],
        value="ts",
        chunk=F.floor(F.col("offset") / F.lit(chunk)),
        out="prior_max_ts",
        op="max",
        inclusive=False,
    )
    lag = F.unix_micros(F.col("prior_max_ts")) - F.unix_micros(F.col("ts"))
    return with_prior.where(lag > F.lit(lateness_seconds * 1_000_000)).select(
        F.lit(log).alias("log"),
        "partition",
        "offset",
        "ts",
        "prior_max_ts",
        F.floor(lag / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
    )


def quality_row(ingested: DataFrame, late: DataFrame, log: str, count_non_created: bool) -> DataFrame:
    """records / accepted / rejected / null_keys / late / non_created of one
    ingested log (with its raw key in ``_record_key``) and its late records,
    summed in one aggregate over the union of both."""
    ok = F.col("reject_reason").isNull()
    flags = ingested.select(
        F.lit(1).alias("r"),
        ok.cast("int").alias("a"),
        (~ok).cast("int").alias("j"),
        F.col("_record_key").isNull().cast("int").alias("k"),
        F.lit(0).alias("l"),
        (ok & ~(F.coalesce(F.col("state"), F.lit("")) == F.lit("CREATED"))).cast("int").alias("n")
        if count_non_created
        else F.lit(0).alias("n"),
    )
    late_flags = late.select(*[F.lit(0).alias(c) for c in "rajk"], F.lit(1).alias("l"), F.lit(0).alias("n"))
    sums = flags.unionByName(late_flags).agg(*[F.sum(c).cast("bigint").alias(c) for c in "rajkln"])
    return sums.select(
        F.lit(log).alias("log"),
        F.coalesce("r", F.lit(0)).alias("records"),
        F.coalesce("a", F.lit(0)).alias("accepted"),
        F.coalesce("j", F.lit(0)).alias("rejected"),
        F.coalesce("k", F.lit(0)).alias("null_keys"),
        F.coalesce("l", F.lit(0)).alias("late"),
        (F.coalesce("n", F.lit(0)) if count_non_created else F.lit(None).cast("bigint")).alias("non_created"),
    )


def verdict_log_audit(expected: DataFrame, logged: DataFrame) -> DataFrame:
    """Logged verdicts against those the rules give, per order key and rule.

    Both sides have key, analysed_from and pass.  finding is MISSING without a logged verdict, UNEXPECTED without an
    expected one, CONTRADICTS when a logged outcome is none of the expected ones, and AGREES otherwise.
    """
    sides = expected.select("key", "analysed_from", "pass", F.lit(False).alias("_logged")).unionByName(
        logged.select("key", "analysed_from", "pass", F.lit(True).alias("_logged"))
    )
    counted = sides.groupBy("key", "analysed_from").agg(
        F.count_if(~F.col("_logged")).alias("expected"),
        F.count_if(~F.col("_logged") & F.col("pass")).alias("expected_passes"),
        F.count_if("_logged").alias("logged"),
        F.count_if(F.col("_logged") & F.col("pass")).alias("logged_passes"),
    )
    contradicts = F.expr(
        "(logged_passes > 0 and expected_passes = 0) or (logged > logged_passes and expected = expected_passes)"
    )
    finding = (
        F.when(F.col("logged") == 0, "MISSING")
        .when(F.col("expected") == 0, "UNEXPECTED")
        .when(contradicts, "CONTRADICTS")
        .otherwise("AGREES")
    )
    return counted.withColumn("finding", finding)
