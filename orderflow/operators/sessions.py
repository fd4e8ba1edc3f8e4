"""Session windows over verdicts and the quorum that validates an order.

Per order key, verdicts sorted by time form sessions: a new session starts
where a verdict comes more than ``gap`` after the previous one (exactly
``gap`` apart stays in one session).  Failing verdicts add nothing to the
pass count but still extend the session.  All steps run per key; the key's
hash partitioning is set once and reused by every window and aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP = "5 minutes"


def _micros(interval: str) -> int:
    amount, unit = interval.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(float(amount) * scale * 1_000_000)


def sessionize(verdicts: DataFrame, gap: str = GAP) -> DataFrame:
    """Add ``session_no`` (0, 1, ... per key) to keyed verdict rows.

    Input needs key, ts, partition, offset.  Rows with a null key are dropped.
    """
    w = Window.partitionBy("key").orderBy("ts", "partition", "offset")
    prev = F.lag("ts").over(w)
    starts = F.when(
        prev.isNull() | (F.unix_micros(F.col("ts")) - F.unix_micros(prev) > F.lit(_micros(gap))), 1
    ).otherwise(0)
    marked = verdicts.where(F.col("key").isNotNull()).withColumn("_start", starts)
    return marked.withColumn(
        "session_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1
    ).drop("_start")


def session_pass_counts(verdicts: DataFrame, gap: str = GAP) -> DataFrame:
    """One row per key and session: bounds, verdicts counted and passes counted."""
    s = sessionize(verdicts, gap)
    return s.groupBy("key", "session_no").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("verdicts"),
        F.count_if(F.col("pass")).alias("passes"),
    ).select("key", "session_start", "session_end", "verdicts", "passes")


def verdict_quorums(verdicts: DataFrame, n: int = 3, gap: str = GAP) -> DataFrame:
    """Sessions with at least ``n`` passing verdicts, stamped with the n-th pass's time.

    Records are counted, not rules: two submissions of one order can reach
    the quorum together.
    """
    s = sessionize(verdicts, gap)
    w = Window.partitionBy("key", "session_no").orderBy("ts", "partition", "offset").rowsBetween(
        Window.unboundedPreceding, 0
    )
    ranked = s.withColumn("_pass_no", F.sum(F.col("pass").cast("int")).over(w))
    return (
        ranked.groupBy("key", "session_no")
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count_if(F.col("pass")).alias("passes"),
            F.min(F.when(F.col("pass") & (F.col("_pass_no") == n), F.col("ts"))).alias("quorum_ts"),
        )
        .where(F.col("passes") >= n)
        .select("key", "session_start", "session_end", "passes", "quorum_ts")
    )


def quorum_by_distinct_rules(verdicts: DataFrame, n: int = 3, gap: str = GAP) -> DataFrame:
    """Sessions where at least ``n`` distinct rules passed.

    quorum_ts is the earliest time at which n distinct rules have passed: the
    n-th smallest first-pass time among the session's rules.
    """
    s = sessionize(verdicts, gap)
    by_rule = s.groupBy("key", "session_no", "analysed_from").agg(
        F.min("ts").alias("_start"), F.max("ts").alias("_end"), F.min(F.when(F.col("pass"), F.col("ts"))).alias("_first")
    )
    reached = by_rule.groupBy("key", "session_no").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.count("_first").alias("rules"),
        F.sort_array(F.collect_list("_first")).alias("_firsts"),
    )
    return reached.where(F.col("rules") >= n).select(
        "key", "session_start", "session_end", "rules", F.get("_firsts", F.lit(n - 1)).alias("quorum_ts")
    )


def verdicts_complete(verdicts: DataFrame, n: int = 3) -> DataFrame:
    """Unwindowed count of verdicts per key, flagged finished at ``n``."""
    return (
        verdicts.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("verdicts"))
        .withColumn("finished", F.col("verdicts") >= n)
    )
