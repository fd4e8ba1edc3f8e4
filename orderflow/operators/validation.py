"""Interval joins that turn quorums and verdicts into order transitions.

Each join matches on the order key and a time band around the verdict or
quorum, bounds included.  Spark plans them as equi-joins on the key with
the band as a join condition, so only records of one key are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow import schemas as S
from orderflow.operators.rules import created_orders
from orderflow.operators.sessions import verdict_quorums


def _band(a: Column, b: Column, seconds: int) -> Column:
    return F.abs(F.unix_micros(a) - F.unix_micros(b)) <= F.lit(seconds * 1_000_000)


def validate_orders(quorums: DataFrame, accepted: DataFrame, within_seconds: int = 300) -> DataFrame:
    """VALIDATED rows: each quorum paired with every CREATED record of its key
    within ``within_seconds``; ts is the later of the two times.

    Columns: key, session_start, partition, offset, ts, state and the order columns.
    """
    q = quorums.select(
        F.col("key").alias("_qkey"), "session_start", F.col("quorum_ts")
    )
    o = created_orders(accepted)
    joined = o.join(q, (o["key"] == q["_qkey"]) & _band(o["ts"], q["quorum_ts"], within_seconds), "inner")
    cols = [c for c in S.ORDER_COLUMNS if c != "state"]
    return joined.select(
        "key",
        "session_start",
        "partition",
        "offset",
        F.greatest(F.col("ts"), F.col("quorum_ts")).alias("ts"),
        F.lit(S.VALIDATED).alias("state"),
        *cols,
    )


def _verdict_struct() -> Column:
    return F.struct(
        F.col("verdict_id").alias("id"),
        F.col("analysed_from").alias("analysedFrom"),
        F.col("v_order_id").alias("orderId"),
        F.col("pass").alias("pass"),
    )


def _pairs(verdicts: DataFrame, accepted: DataFrame, within_seconds: int) -> DataFrame:
    v = verdicts.where(F.col("key").isNotNull()).select(
        F.col("partition").alias("v_partition"),
        F.col("offset").alias("v_offset"),
        F.col("key").alias("_vkey"),
        F.col("ts").alias("v_ts"),
        "verdict_id",
        "analysed_from",
        F.col("order_id").alias("v_order_id"),
        "pass",
    )
    o = created_orders(accepted)
    return o.join(v, (o["key"] == v["_vkey"]) & _band(o["ts"], v["v_ts"], within_seconds), "inner")


def attach_verdicts(verdicts: DataFrame, accepted: DataFrame, within_seconds: int = 300) -> DataFrame:
    """One row per verdict and CREATED record of its key within the band, with
    that verdict added to the record's analysis (as a set)."""
    p = _pairs(verdicts, accepted, within_seconds)
    return p.select(
        "v_partition",
        "v_offset",
        "partition",
        "offset",
        "key",
        "order_id",
        F.array_union(F.col("analysis"), F.array(_verdict_struct())).alias("analysis"),
        F.greatest(F.col("ts"), F.col("v_ts")).alias("ts"),
    )


def fail_orders(verdicts: DataFrame, accepted: DataFrame, within_seconds: int = 15) -> DataFrame:
    """FAILED rows: each failing verdict paired with the CREATED records of its
    key within ``within_seconds``; state is ``FAILED: <rule>``."""
    p = _pairs(verdicts.where(~F.col("pass")), accepted, within_seconds)
    return p.select(
        "v_partition",
        "v_offset",
        "partition",
        "offset",
        "key",
        "order_id",
        F.concat(F.lit(S.FAILED_PREFIX + ": "), F.col("analysed_from")).alias("state"),
        F.array_union(F.col("analysis"), F.array(_verdict_struct())).alias("analysis"),
        F.greatest(F.col("ts"), F.col("v_ts")).alias("ts"),
        "v_ts",
    )


def first_failure(failed: DataFrame) -> DataFrame:
    """The first FAILED row per key, by (verdict ts, v_partition, v_offset, partition, offset)."""
    order = F.struct("v_ts", "v_partition", "v_offset", "partition", "offset")
    row = F.struct("v_partition", "v_offset", "partition", "offset", "order_id", "state", "ts", "analysis")
    picked = failed.groupBy("key").agg(F.min_by(row, order).alias("_r"))
    return picked.select(
        "key",
        *[F.col("_r")[c].alias(c) for c in ["v_partition", "v_offset", "partition", "offset", "order_id", "state", "ts", "analysis"]],
    )


def explain_validation(verdicts: DataFrame, accepted: DataFrame, n: int = 3) -> DataFrame:
    """Per key with a CREATED record: its verdicts, the rules that failed it, and why it was validated or not.

    finding is the first that applies: OVERRULED (validated although a rule failed), VALIDATED, UNJUDGED (no verdicts),
    REFUSED (too few passes, and a rule failed), INCOMPLETE (too few passes), SCATTERED (enough passes, but in different
    sessions) and TOO_FAR (no quorum near enough to a CREATED record).
    """
    submitted = created_orders(accepted).groupBy("key").agg(F.count(F.lit(1)).alias("submissions"))
    failed = F.sort_array(F.collect_set(F.when(~F.col("pass"), F.col("analysed_from"))))
    judged = verdicts.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.count(F.lit(1)).alias("verdicts"), F.count_if("pass").alias("passes"), failed.alias("failed_rules")
    )
    quorums = verdict_quorums(verdicts, n)
    reached = quorums.select("key", F.lit(True).alias("_reached")).distinct()
    validated = validate_orders(quorums, accepted).select("key", F.lit(True).alias("_validated")).distinct()
    joined = submitted.join(judged, "key", "left").join(reached, "key", "left").join(validated, "key", "left")
    joined = joined.na.fill(0, ["verdicts", "passes"]).na.fill(False, ["_reached", "_validated"])
    joined = joined.withColumn("failed_rules", F.coalesce("failed_rules", F.array().cast("array<string>")))
    refused, few = F.size("failed_rules") > 0, F.col("passes") < n
    finding = (
        F.when(F.col("_validated") & refused, "OVERRULED")
        .when(F.col("_validated"), "VALIDATED")
        .when(F.col("verdicts") == 0, "UNJUDGED")
        .when(few & refused, "REFUSED")
        .when(few, "INCOMPLETE")
        .when(~F.col("_reached"), "SCATTERED")
        .otherwise("TOO_FAR")
    )
    return joined.select("key", "submissions", "verdicts", "passes", "failed_rules", finding.alias("finding"))
