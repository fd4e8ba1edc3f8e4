"""Declared SQL views over the raw logs.

A declared view exposes only the declared columns.  Unlike the strict
ingest, it drops no row and applies no default: a column is null where the
value is unreadable, the field is absent or null, or its JSON type does not
fit.  Unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.sources.json_codec import lenient_field, parse_document
from orderflow.sources.logs import BIGINT, BOOL, INT, STRING

ORDERS_VIEW = "orders_stream"
ORDERS_ANALYSIS_VIEW = "orders_analysis_stream"
VERDICTS_VIEW = "order_validations_stream"


def _object(v: Column, path: str, fields: list[tuple[str, object]]) -> Column:
    sub = F.try_variant_get(v, path, "variant")
    is_obj = F.try_variant_get(sub, "$", "map<string,variant>").isNotNull()
    return F.when(is_obj, F.struct(*[lenient_field(sub, f"$.{name}", kind).alias(name) for name, kind in fields]))


def _verdicts(v: Column) -> Column:
    """The attached verdicts; null unless a list, with null for entries that are no objects."""
    fields = [("id", BIGINT), ("analysedFrom", STRING), ("orderId", BIGINT), ("pass", BOOL)]
    return F.transform(F.try_variant_get(v, "$.analysis", "array<variant>"), lambda e: _object(e, "$", fields))


def declared_orders(records: DataFrame, analysis: bool = False) -> DataFrame:
    """id, user (id, name, age), product (id, name, price), quantity, state and,
    if asked for, analysis (id, analysedFrom, orderId, pass of each verdict)."""
    v = F.col("_document")
    return parse_document(records, "value", "_document").select(
        "partition",
        "offset",
        lenient_field(v, "$.id", BIGINT).alias("id"),
        _object(v, "$.user", [("id", BIGINT), ("name", STRING), ("age", INT)]).alias("user"),
        _object(v, "$.product", [("id", BIGINT), ("name", STRING), ("price", INT)]).alias("product"),
        lenient_field(v, "$.quantity", BIGINT).alias("quantity"),
        lenient_field(v, "$.state", STRING).alias("state"),
        *([_verdicts(v).alias("analysis")] if analysis else []),
    )


def declared_verdicts(records: DataFrame) -> DataFrame:
    """id, analysedfrom, orderid, pass read from the camelCase JSON fields."""
    v = F.col("_document")
    return parse_document(records, "value", "_document").select(
        "partition",
        "offset",
        lenient_field(v, "$.id", BIGINT).alias("id"),
        lenient_field(v, "$.analysedFrom", STRING).alias("analysedfrom"),
        lenient_field(v, "$.orderId", BIGINT).alias("orderid"),
        lenient_field(v, "$.pass", BOOL).alias("pass"),
    )


def register(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view and return the view as a table."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
