"""Writing orders and verdicts back as keyed JSON messages.

The encoders produce exactly the fields the decoders read, with the
service's camelCase names, so an appended log reads back unchanged.  Log
folders are only ever appended to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.keys import order_key


def nested_order() -> Column:
    """A decoded order row as a struct shaped like the Order JSON."""
    return F.struct(
        F.col("order_id").alias("id"),
        F.struct(
            F.col("user_id").alias("id"),
            F.col("user_name").alias("name"),
            F.col("user_age").alias("age"),
            F.col("payment_methods").alias("paymentMethods"),
        ).alias("user"),
        F.struct(
            F.col("product_id").alias("id"),
            F.col("product_name").alias("name"),
            F.col("product_price").alias("price"),
        ).alias("product"),
        F.col("quantity").alias("quantity"),
        F.col("state").alias("state"),
        F.col("analysis").alias("analysis"),
        F.col("is_fraud").alias("isFraud"),
    )


def order_document() -> Column:
    """The Order JSON of a decoded order row."""
    return F.to_json(nested_order(), {"ignoreNullFields": "false"})


def verdict_document() -> Column:
    """The verdict JSON of a decoded verdict row."""
    return F.to_json(
        F.struct(
            F.col("verdict_id").alias("id"),
            F.col("analysed_from").alias("analysedFrom"),
            F.col("order_id").alias("orderId"),
            F.col("pass").alias("pass"),
        ),
        {"ignoreNullFields": "false"},
    )


def encode_orders(orders: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Messages for decoded orders: key = order key, value = Order JSON.

    ``carry`` names extra columns kept beside the message (such as the
    identity used to append a message only once).
    """
    return orders.select(
        order_key().alias("key"),
        order_document().alias("value"),
        F.col("ts"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        *carry,
    )


def encode_verdicts(verdicts: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Messages for decoded verdicts under their record key."""
    return verdicts.select(
        "key",
        verdict_document().alias("value"),
        "ts",
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        *carry,
    )


def append_messages(messages: DataFrame, log_dir: str) -> None:
    """Append messages to a log folder (never overwrites earlier files)."""
    messages.write.mode("append").parquet(log_dir)


def as_raw_log(messages: DataFrame) -> DataFrame:
    """View appended messages in the raw log shape (partition, offset = source)."""
    return messages.select(
        "key",
        "value",
        F.col("ts").alias("timestamp"),
        F.col("src_partition").alias("partition"),
        F.col("src_offset").alias("offset"),
    )
