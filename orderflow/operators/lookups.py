"""The read API's lookups, answered as set-based queries over current tables.

Each request of the request log is parsed with string expressions, then
joined to the current table by id or by key: one join answers every request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.keys import parse_long

ONE = r"^/order/([^/]+)$"
MULTI_PREFIX = "/order/multi/"
USER_PRODUCT = r"^/u/([^/]*)/order/product/([^/]*)$"


def percent_decode(text: Column) -> Column:
    """Percent-decode as UTF-8; a literal '+' stays '+'.  Null when malformed."""
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def single_requests(requests: DataFrame) -> DataFrame:
    """``/order/{id}`` requests with the parsed id (null when not an integer)."""
    one = requests.where(F.col("path").rlike(ONE))
    return one.select("request_id", parse_long(F.regexp_extract("path", ONE, 1)).alias("order_id"))


def order_by_id(requests: DataFrame, by_id: DataFrame) -> DataFrame:
    """One row per single-order request whose id is in the table by id."""
    ids = single_requests(requests).where(F.col("order_id").isNotNull())
    return ids.join(by_id.select("order_id", "key", "state"), "order_id", "inner").select(
        "request_id", "order_id", "key", "state"
    )


def multi_segments(requests: DataFrame) -> DataFrame:
    """One row per ``/order/multi/`` request and dash-separated segment."""
    multi = requests.where(F.col("path").startswith(MULTI_PREFIX))
    rest = F.substring(F.col("path"), len(MULTI_PREFIX) + 1, 1 << 30)
    exploded = multi.select("request_id", F.posexplode(F.split(rest, "-", -1)).alias("position", "id_text"))
    return exploded.withColumn("order_id", parse_long(F.col("id_text"))).withColumn("position", F.col("position").cast("int"))


def orders_by_ids(requests: DataFrame, by_id: DataFrame) -> DataFrame:
    """Every segment of every multi request, flagged found when in the table."""
    segs = multi_segments(requests)
    table = by_id.select(F.col("order_id").alias("_id"), "key", "state", F.lit(True).alias("_hit"))
    joined = segs.join(table, segs["order_id"] == table["_id"], "left")
    return joined.select(
        "request_id",
        "position",
        "id_text",
        "order_id",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
        "key",
        "state",
    )


def user_product_requests(requests: DataFrame) -> DataFrame:
    """``/u/{name}/order/product/{id}`` requests, name decoded, id parsed."""
    up = requests.where(F.col("path").rlike(USER_PRODUCT))
    return up.select(
        "request_id",
        percent_decode(F.regexp_extract("path", USER_PRODUCT, 1)).alias("user_name"),
        parse_long(F.regexp_extract("path", USER_PRODUCT, 2)).alias("product_id"),
    )


def orders_by_user_product(requests: DataFrame, current: DataFrame) -> DataFrame:
    """Current orders of the decoded user for the requested product."""
    reqs = user_product_requests(requests).where(F.col("user_name").isNotNull() & F.col("product_id").isNotNull())
    cur = current.select("key", "order_id", "state", "user_name", "product_id")
    return reqs.join(cur, ["user_name", "product_id"], "inner").select("request_id", "key", "order_id", "state")


def route(path: Column) -> Column:
    return (
        F.when(path == F.lit("/order"), F.lit("all"))
        .when(path.startswith(MULTI_PREFIX), F.lit("multi"))
        .when(path.rlike(ONE), F.lit("one"))
        .when(path.rlike(USER_PRODUCT), F.lit("user_product"))
        .otherwise(F.lit("unknown"))
    )


def answer_requests(requests: DataFrame, by_id: DataFrame, current: DataFrame, all_orders: DataFrame) -> DataFrame:
    """Per request: its route, the number of ids asked and of rows returned."""
    base = requests.select("request_id", route(F.col("path")).alias("route"))
    one = order_by_id(requests, by_id).groupBy("request_id").agg(F.count(F.lit(1)).alias("_one"))
    multi = orders_by_ids(requests, by_id).groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("_segments"), F.count_if("found").alias("_found")
    )
    up = orders_by_user_product(requests, current).groupBy("request_id").agg(F.count(F.lit(1)).alias("_up"))
    total_all = all_orders.agg(F.count(F.lit(1))).scalar()
    out = base.join(one, "request_id", "left").join(multi, "request_id", "left").join(up, "request_id", "left")
    requested = F.when(F.col("route") == "one", F.lit(1)).when(F.col("route") == "multi", F.col("_segments"))
    returned = (
        F.when(F.col("route") == "one", F.coalesce("_one", F.lit(0)))
        .when(F.col("route") == "multi", F.coalesce("_found", F.lit(0)))
        .when(F.col("route") == "user_product", F.coalesce("_up", F.lit(0)))
        .when(F.col("route") == "all", total_all)
        .otherwise(F.lit(0))
    )
    return out.select("request_id", "route", requested.cast("int").alias("requested"), returned.cast("bigint").alias("returned"))
