"""Laws the jobs keep on whole tables: round trips, balances, stock floors,
and independence from partitioning."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from orderflow import jobs
from orderflow.sources import entities

from .oracle import _norm


def _rows(df, cols):
    return sorted(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def test_entity_export_loads_back(spark, sf_odd):
    loaded = jobs.entity_json_load(spark, sf_odd)
    users = spark.read.parquet(f"{sf_odd}/user_profiles.parquet")
    products = spark.read.parquet(f"{sf_odd}/product_catalog.parquet")
    methods = F.coalesce("payment_methods", F.array(F.struct(F.lit(1).cast("bigint").alias("id"), F.lit("cartao").alias("name"))))
    want_users = users.select(F.lit("User").alias("entity"), "pos", "id", "name", F.coalesce("age", F.lit(34)).alias("age"), methods.alias("payment_methods"))
    cols = ["entity", "pos", "id", "name", "age", "payment_methods"]
    assert _rows(loaded.where("entity = 'User'"), cols) == _rows(want_users, cols)
    want_products = products.select(F.lit("Product").alias("entity"), "pos", "id", "name", "price")
    pcols = ["entity", "pos", "id", "name", "price"]
    assert _rows(loaded.where("entity = 'Product'"), pcols) == _rows(want_products, pcols)


def test_load_fills_absent_entity_fields(spark):
    docs = spark.createDataFrame([("User", 0, "{}"), ("Product", 1, '{"name": "pipa"}')], "entity string, pos bigint, document string")
    got = {r.entity: r for r in entities.load_entities(docs, default_user_name="Ana").collect()}
    assert (got["User"].id, got["User"].name, got["User"].age) == (1, "Ana", 34)
    assert (got["Product"].id, got["Product"].name, got["Product"].price) == (1, "pipa", 22)


def test_reservations_never_take_known_stock_below_zero(spark, sf_odd):
    res = jobs.reserve_stock(spark, sf_odd, out_dir=tempfile.mkdtemp(prefix="orderflow-out-"))
    catalog = spark.read.parquet(f"{sf_odd}/product_catalog.parquet")
    known = res.join(catalog.select(F.col("name").alias("product_name")).distinct(), "product_name")
    assert known.where("remaining < 0").count() == 0


def test_wallets_reconcile(spark, sf_odd):
    rec = jobs.wallet_reconciliation(spark, sf_odd, out_dir=tempfile.mkdtemp(prefix="orderflow-out-"))
    assert rec.count() > 0 and rec.where("NOT balanced").count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf_odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            a = jobs.verdict_quorums(spark, sf_odd)
            b = jobs.order_replay_serial(spark, sf_odd, out_dir=tempfile.mkdtemp(prefix="orderflow-out-"))
            results.append((_rows(a, a.columns), _rows(b, b.columns)))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_orders_found_validated_are_the_validated_ones(spark, sf_small):
    found = jobs.explain_validation(spark, sf_small).where("finding in ('OVERRULED', 'VALIDATED')").select("key")
    validated = jobs.validate_orders(spark, sf_small).select("key").distinct()
    assert sorted(found.collect()) == sorted(validated.collect()) != []
