"""Bulk JSON export and load of entities: users, products, payment methods and contracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow import schemas as S
from orderflow.operators.lookup import bounded_broadcast, first_by_name
from orderflow.operators.tables import last_per
from orderflow.sources.json_codec import Arr, Field, Obj, ddl, decode_document
from orderflow.sources.logs import BIGINT, INT, STRING, order_kind
from orderflow.sources.sinks import nested_order


def user_kind(default_user_name: str = S.DEFAULT_USER_NAME) -> Obj:
    return [f for f in order_kind(default_user_name).fields if f.name == "user"][0].kind


def product_kind() -> Obj:
    return Obj(
        (
            Field("id", BIGINT, S.DEFAULT_PRODUCT["id"]),
            Field("name", STRING, S.DEFAULT_PRODUCT["name"]),
            Field("price", INT, S.DEFAULT_PRODUCT["price"]),
        )
    )


def export_entities(users: DataFrame, products: DataFrame) -> DataFrame:
    """One JSON document per user and product; null ages and payment lists
    are written with the User defaults."""
    default_methods = F.array(
        F.struct(
            F.lit(S.DEFAULT_PAYMENT_METHOD["id"]).cast("bigint").alias("id"),
            F.lit(S.DEFAULT_PAYMENT_METHOD["name"]).alias("name"),
        )
    )
    user_docs = users.select(
        F.lit("User").alias("entity"),
        "pos",
        "id",
        F.to_json(
            F.struct(
                "id",
                "name",
                F.coalesce(F.col("age"), F.lit(S.DEFAULT_USER_AGE)).alias("age"),
                F.coalesce(F.col("payment_methods"), default_methods).alias("paymentMethods"),
            ),
            {"ignoreNullFields": "false"},
        ).alias("document"),
    )
    product_docs = products.select(
        F.lit("Product").alias("entity"),
        "pos",
        "id",
        F.to_json(F.struct("id", "name", "price"), {"ignoreNullFields": "false"}).alias("document"),
    )
    return user_docs.unionByName(product_docs)


def load_entities(documents: DataFrame, default_user_name: str = S.DEFAULT_USER_NAME) -> DataFrame:
    """Typed rows from entity documents, absent fields taking the defaults."""
    is_user = F.col("entity") == F.lit("User")
    users = decode_document(
        documents.where(is_user), "document", user_kind(default_user_name), "_u", "reject_reason", ["entity", "pos"]
    ).withColumn("_p", F.lit(None).cast(ddl(product_kind())))
    products = decode_document(
        documents.where(~is_user), "document", product_kind(), "_p", "reject_reason", ["entity", "pos"]
    ).withColumn("_u", F.lit(None).cast(ddl(user_kind(default_user_name))))
    decoded = users.unionByName(products)
    u, p = F.col("_u"), F.col("_p")
    return decoded.select(
        "entity",
        "pos",
        F.coalesce(u["id"], p["id"]).alias("id"),
        F.coalesce(u["name"], p["name"]).alias("name"),
        u["age"].alias("age"),
        u["paymentMethods"].alias("payment_methods"),
        p["price"].alias("price"),
        "reject_reason",
    )


def payment_method_kind() -> Obj:
    return [f for f in user_kind().fields if f.name == "paymentMethods"][0].kind.element


def contract_kind() -> Obj:
    item = Obj((Field("product", product_kind()), Field("quantity", BIGINT, S.DEFAULT_QUANTITY)))
    return Obj(
        (
            Field("id", BIGINT, S.DEFAULT_CONTRACT_ID),
            Field("user", user_kind()),
            Field("order", order_kind()),
            Field("products", Arr(item), [{}]),
        )
    )


def _complete_methods(methods: Column) -> Column:
    """Payment methods with defaults for a null list, null entries and null fields."""
    default = payment_method_kind().default_value()
    complete = F.transform(
        methods,
        lambda m: F.struct(F.coalesce(m["id"], default["id"]).alias("id"), F.coalesce(m["name"], default["name"]).alias("name")),
    )
    return F.coalesce(complete, F.array(default))


def export_payment_methods(users: DataFrame) -> DataFrame:
    """One JSON document per payment method of each user: pos, position in the user's list, document."""
    methods = users.select("pos", F.posexplode(_complete_methods(F.col("payment_methods"))).alias("position", "method"))
    return methods.select("pos", "position", F.to_json("method").alias("document"))


def load_payment_methods(documents: DataFrame) -> DataFrame:
    """Typed rows from payment method documents, absent fields taking the defaults."""
    keep = ["pos", "position", "document"]
    decoded = decode_document(documents, "document", payment_method_kind(), "_m", "reject_reason", keep)
    return decoded.select(*keep, F.col("_m")["id"].alias("method_id"), F.col("_m")["name"].alias("name"), "reject_reason")


def export_contracts(events: DataFrame, users: DataFrame, accepted: DataFrame) -> DataFrame:
    """One JSON document per added contract: seq, document.

    A contract holds the first user profile of its holder's name, the last record of its order's id, and its products.
    Whatever is null or not found takes its default, but the holder's name and the order's id stay.
    """
    adds = events.where("op = 'add'").select("seq", "holder", "contract_id", "order_id", "products")
    profiles = first_by_name(users, ["id", "age", "payment_methods"]).withColumnRenamed("name", "holder")
    ordered = accepted.join(adds.select("order_id").distinct(), "order_id", "left_semi")
    orders = last_per(ordered, "order_id", S.ORDER_COLUMNS[1:]).select("order_id", nested_order().alias("_order"))
    joined = adds.join(bounded_broadcast(profiles), "holder", "left").join(orders, "order_id", "left")

    user = F.struct(
        F.coalesce("id", F.lit(S.DEFAULT_USER_ID).cast("bigint")).alias("id"),
        F.coalesce("holder", F.lit(S.DEFAULT_USER_NAME)).alias("name"),
        F.coalesce("age", F.lit(S.DEFAULT_USER_AGE)).alias("age"),
        _complete_methods(F.col("payment_methods")).alias("paymentMethods"),
    )
    order_id = F.coalesce("order_id", F.lit(S.DEFAULT_ORDER_ID).cast("bigint"))
    order = F.coalesce("_order", order_kind().default_value().withField("id", order_id))
    product, quantity = product_kind().default_value(), F.lit(S.DEFAULT_QUANTITY).cast("bigint")

    def item(entry: Column) -> Column:
        fields = [F.coalesce(entry["product"][name], product[name]).alias(name) for name in ("id", "name", "price")]
        return F.struct(F.struct(*fields).alias("product"), F.coalesce(entry["quantity"], quantity).alias("quantity"))

    products = F.coalesce(F.transform("products", item), F.array(F.struct(product.alias("product"), quantity.alias("quantity"))))
    contract_id = F.coalesce("contract_id", F.lit(S.DEFAULT_CONTRACT_ID).cast("bigint"))
    contract = F.struct(contract_id.alias("id"), user.alias("user"), order.alias("order"), products.alias("products"))
    return joined.select("seq", F.to_json(contract, {"ignoreNullFields": "false"}).alias("document"))


def load_contracts(documents: DataFrame) -> DataFrame:
    """Typed rows from contract documents, absent fields taking the defaults."""
    decoded = decode_document(documents, "document", contract_kind(), "_c", "reject_reason", ["seq", "document"])
    c = F.col("_c")
    return decoded.select(
        "seq",
        "document",
        c["id"].alias("contract_id"),
        c["user"]["id"].alias("user_id"),
        c["user"]["name"].alias("user_name"),
        c["order"]["id"].alias("order_id"),
        c["order"]["state"].alias("order_state"),
        c["products"].alias("products"),
        "reject_reason",
    )
