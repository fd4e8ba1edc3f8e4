"""Reading the keyed order and verdict logs as typed records.

A raw log has the broker's shape: ``key, value, timestamp, partition,
offset``.  ``(partition, offset)`` identifies a record, and overlapping dumps
may repeat a record whole; every reader here counts such copies once.
Values are decoded strictly (see :mod:`orderflow.sources.json_codec`):
records that cannot be read keep their position and get a ``reject_reason``
instead of order columns, so that a quarantine table can be written from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow import schemas as S
from orderflow.functions.keys import order_key
from orderflow.sources.json_codec import Arr, Field, Obj, Scalar, decode_document

BIGINT, INT, STRING, BOOL = Scalar("bigint"), Scalar("int"), Scalar("string"), Scalar("boolean")


def verdict_kind(required: bool = True) -> Obj:
    """A verdict document; ``analysedFrom`` and ``orderId`` have no default."""
    return Obj(
        (
            Field("id", BIGINT, S.DEFAULT_VERDICT_ID),
            Field("analysedFrom", STRING, None, required=required),
            Field("orderId", BIGINT, None, required=required),
            Field("pass", BOOL, S.DEFAULT_PASS),
        )
    )


def order_kind(default_user_name: str = S.DEFAULT_USER_NAME) -> Obj:
    """An order document with the defaults of every nesting level."""
    payment = Obj(
        (
            Field("id", BIGINT, S.DEFAULT_PAYMENT_METHOD["id"]),
            Field("name", STRING, S.DEFAULT_PAYMENT_METHOD["name"]),
        )
    )
    user = Obj(
        (
            Field("id", BIGINT, S.DEFAULT_USER_ID),
            Field("name", STRING, default_user_name),
            Field("age", INT, S.DEFAULT_USER_AGE),
            Field("paymentMethods", Arr(payment), [dict(S.DEFAULT_PAYMENT_METHOD)]),
        )
    )
    product = Obj(
        (
            Field("id", BIGINT, S.DEFAULT_PRODUCT["id"]),
            Field("name", STRING, S.DEFAULT_PRODUCT["name"]),
            Field("price", INT, S.DEFAULT_PRODUCT["price"]),
        )
    )
    return Obj(
        (
            Field("id", BIGINT, S.DEFAULT_ORDER_ID),
            Field("user", user, None),
            Field("product", product, None),
            Field("quantity", BIGINT, S.DEFAULT_QUANTITY),
            Field("state", STRING, S.DEFAULT_STATE),
            Field("analysis", Arr(verdict_kind()), []),
            Field("isFraud", BOOL, S.DEFAULT_IS_FRAUD),
        )
    )


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per record ``(partition, offset)``: whole repeated rows count once.

    Filters on decoded columns belong after this step: the aggregate keeps the
    optimizer from inlining the whole decoding into a pushed-down filter.
    """
    return raw.dropDuplicates(["partition", "offset"])


def _tasks(raw: DataFrame, rows_per_task: int) -> int:
    """The session's number of shuffle partitions, or more if a task would get over ``rows_per_task`` rows."""
    return max(int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-raw.count() // rows_per_task))


def decode_orders(raw: DataFrame, default_user_name: str = S.DEFAULT_USER_NAME) -> DataFrame:
    """Decode every row of a raw orders log (copies not removed).

    Columns: partition, offset, key, ts, the order columns and reject_reason.
    A record with a null key gets the key derived from its order.
    """
    o = F.col("_o")
    renamed = raw.select(
        "partition", "offset", F.col("key").alias("_record_key"), F.col("timestamp").alias("ts"), "value"
    )
    decoded = decode_document(
        renamed, "value", order_kind(default_user_name), "_o", "reject_reason", ["partition", "offset", "_record_key", "ts"]
    )
    flat = decoded.select(
        "partition",
        "offset",
        "_record_key",
        "ts",
        o["id"].alias("order_id"),
        o["user"]["id"].alias("user_id"),
        o["user"]["name"].alias("user_name"),
        o["user"]["age"].alias("user_age"),
        o["user"]["paymentMethods"].alias("payment_methods"),
        o["product"]["id"].alias("product_id"),
        o["product"]["name"].alias("product_name"),
        o["product"]["price"].alias("product_price"),
        o["quantity"].alias("quantity"),
        o["state"].alias("state"),
        o["analysis"].alias("analysis"),
        o["isFraud"].alias("is_fraud"),
        "reject_reason",
    )
    key = F.coalesce(F.col("_record_key"), F.when(F.col("reject_reason").isNull(), order_key()))
    return flat.select("partition", "offset", key.alias("key"), "ts", *S.ORDER_COLUMNS, "reject_reason", "_record_key")


def ingest_orders(raw: DataFrame, default_user_name: str = S.DEFAULT_USER_NAME, rows_per_task: int = 500_000) -> DataFrame:
    """Typed orders, one row per distinct record, rejects carrying a reason.

    A large log is dealt over more tasks, so that none gets much over ``rows_per_task`` orders.
    """
    decoded, tasks = decode_orders(raw, default_user_name), _tasks(raw, rows_per_task)
    if tasks > int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        decoded = decoded.repartition(tasks, "partition", "offset")
    return distinct_records(decoded).drop("_record_key")


def ingest_whole_orders(raw: DataFrame, default_user_name: str = S.DEFAULT_USER_NAME, rows_per_task: int = 500_000) -> DataFrame:
    """As :func:`ingest_orders`, for jobs that keep every column of the orders.

    Copies are removed before decoding: a document takes less room in the shuffle than the decoded order.
    """
    tasks = _tasks(raw, rows_per_task)
    if tasks > int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        raw = raw.repartition(tasks, "partition", "offset")
    return decode_orders(distinct_records(raw), default_user_name).drop("_record_key")


def accepted_orders(raw: DataFrame, default_user_name: str = S.DEFAULT_USER_NAME) -> DataFrame:
    """Readable orders only, one row per distinct record."""
    return ingest_orders(raw, default_user_name).where(F.col("reject_reason").isNull()).drop("reject_reason")


def decode_verdicts(raw: DataFrame) -> DataFrame:
    """Decode every row of a raw verdicts log (copies not removed)."""
    v = F.col("_v")
    renamed = raw.select("partition", "offset", "key", F.col("timestamp").alias("ts"), "value")
    decoded = decode_document(renamed, "value", verdict_kind(), "_v", "reject_reason", ["partition", "offset", "key", "ts"])
    return decoded.select(
        "partition",
        "offset",
        "key",
        "ts",
        v["id"].alias("verdict_id"),
        v["analysedFrom"].alias("analysed_from"),
        v["orderId"].alias("order_id"),
        v["pass"].alias("pass"),
        "reject_reason",
    )


def ingest_verdicts(raw: DataFrame) -> DataFrame:
    """Typed verdicts, one row per distinct record, rejects carrying a reason."""
    return distinct_records(decode_verdicts(raw))


def accepted_verdicts(raw: DataFrame) -> DataFrame:
    """Readable verdicts only, one row per distinct record."""
    return ingest_verdicts(raw).where(F.col("reject_reason").isNull()).drop("reject_reason")


def keyed_verdicts(raw: DataFrame, rows_per_task: int = 500_000) -> DataFrame:
    """Readable verdicts with a key, clustered by key.

    The copies are removed within the key's partitions, so that the
    per-key work downstream (sessions, counts) needs no second shuffle.
    The number of partitions grows with the log, so that a task sorts
    about ``rows_per_task`` verdicts at most, whatever the log's size.
    """
    decoded = decode_verdicts(raw.where(F.col("key").isNotNull()))
    deduped = decoded.repartition(_tasks(raw, rows_per_task), "key").dropDuplicates(["key", "partition", "offset"])
    return deduped.where(F.col("reject_reason").isNull()).drop("reject_reason")


def split_rejects(ingested: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split an ingested log into accepted rows and its quarantine rows."""
    ok = ingested.where(F.col("reject_reason").isNull()).drop("reject_reason")
    bad = ingested.where(F.col("reject_reason").isNotNull())
    return ok, bad


def is_state(state: str) -> Column:
    """Exact, case- and space-sensitive state match."""
    return F.col("state") == F.lit(state)
