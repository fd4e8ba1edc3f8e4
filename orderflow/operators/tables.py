"""Current-order tables derived from the orders log.

"Latest" means last in log order ``(partition, offset)``, never greatest
timestamp.  Each table is one aggregate per key with a partial aggregate on
the map side, so a key's records are reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.keys import is_terminal, state_rank

LOG_ORDER = ("partition", "offset")
PAYLOAD = [
    "order_id",
    "user_id",
    "user_name",
    "product_id",
    "product_name",
    "product_price",
    "quantity",
    "state",
    "is_fraud",
]


def last_per(df: DataFrame, by: str | Sequence[str], columns: Sequence[str], order: Sequence[str | Column] = LOG_ORDER) -> DataFrame:
    """One row per ``by``: ``columns`` of the row greatest in ``order``."""
    by = [by] if isinstance(by, str) else list(by)
    # The greatest row itself, led by its order, so that no column is shuffled twice.
    names = [c if isinstance(c, str) else f"_order{i}" for i, c in enumerate(order)]
    ordering = [F.col(c) if isinstance(c, str) else c.alias(name) for c, name in zip(order, names)]
    greatest = F.max(F.struct(*ordering, *[F.col(c) for c in columns if c not in names]))
    return df.groupBy(*by).agg(greatest.alias("_r")).select(*by, *[F.col("_r")[c].alias(c) for c in columns])


def latest_by_key(accepted: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The last accepted record of each key, whatever its state."""
    cols = columns or ["partition", "offset", "ts", "order_id", "user_name", "product_name", "quantity", "state"]
    return last_per(accepted, "key", cols)


def latest_by_id(accepted: DataFrame) -> DataFrame:
    """The last accepted record of each order id; keys sharing an id collapse."""
    return last_per(accepted, "order_id", ["key", "partition", "offset", "ts", "state"])


def furthest_state(accepted: DataFrame) -> DataFrame:
    """The most advanced record of each key; later in log order breaks ties."""
    ranked = accepted.withColumn("rank", state_rank())
    return last_per(ranked, "key", ["partition", "offset", "state", "rank"], order=("rank", "partition", "offset"))


def all_orders(accepted: DataFrame) -> DataFrame:
    """Distinct payloads of the current records of all keys, in all states."""
    return latest_by_key(accepted, ["partition", "offset", *PAYLOAD]).select(*PAYLOAD).distinct()


def current_state_counts(accepted: DataFrame) -> DataFrame:
    """Per exact state text: number of keys currently in it and of distinct users."""
    current = latest_by_key(accepted, ["partition", "offset", "state", "user_name"])
    return current.groupBy("state").agg(
        F.count(F.lit(1)).alias("keys"), F.count_distinct("user_name").alias("users")
    )


def terminal_orders(accepted: DataFrame) -> DataFrame:
    """Keys whose current record is exactly FINISHED or any-case FAILED-prefixed."""
    current = latest_by_key(accepted, ["partition", "offset", "order_id", "state"])
    return current.where(is_terminal()).select("key", "order_id", "state", "partition", "offset")


def rekey_by_id(accepted: DataFrame) -> DataFrame:
    """The accepted orders keyed by numeric order id, in log order within an id."""
    return accepted.select(
        F.col("order_id").alias("id_key"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        "ts",
        F.col("key").alias("composite_key"),
        "state",
        *[c for c in PAYLOAD if c not in ("state",)],
        "user_age",
        "payment_methods",
        "analysis",
    )


def merge_snapshot(snapshot: DataFrame, new_records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Upsert: per key, the last of the snapshot row and the new records in log order.

    Merging the same records twice changes nothing, and merging in any
    batching gives the table computed over all records at once.
    """
    both = snapshot.select("key", *columns).unionByName(new_records.select("key", *columns))
    return last_per(both, "key", [c for c in columns])


def state_history(orders: DataFrame) -> DataFrame:
    """The states that each key went through, in (partition, offset) order.

    Successive records with the same exact state are one stay, placed and timed
    by its first record.  A key's records are few: one order and its transitions.
    """
    by_key = Window.partitionBy("key").orderBy("partition", "offset")
    changed = F.coalesce(F.col("state") != F.lag("state").over(by_key), F.lit(True)).cast("bigint")
    steps = orders.select("key", "partition", "offset", "ts", "state", changed.alias("_new"))
    steps = steps.withColumn("step", F.sum("_new").over(by_key))
    first = F.min(F.struct("partition", "offset", "ts", "state")).alias("_first")
    stays = steps.groupBy("key", "step").agg(first, F.count(F.lit(1)).alias("records"))
    following = F.lead("_first.state").over(Window.partitionBy("key").orderBy("step"))
    stays = stays.withColumn("next_state", following)
    return stays.select(
        "key", "step", "_first.state", "next_state", "_first.partition", "_first.offset", "_first.ts", "records"
    )
