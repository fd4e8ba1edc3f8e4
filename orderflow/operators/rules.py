"""The three order rules: fraud, stock and credit.

Each rule judges every CREATED order record and emits one verdict.  A rule
is a name plus a boolean Column; :func:`apply_named_rules` evaluates any list
of them in one scan of the orders and unpivots them into verdict rows, so the
catalog and wallets are joined once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow import schemas as S
from orderflow.operators.lookup import bounded_broadcast, first_by_name

VERDICT_COLS = ["partition", "offset", "key", "ts"]


def verdict_id(stage: int | Column) -> Column:
    """A verdict id that is the same on every run of the same input."""
    s = stage if isinstance(stage, Column) else F.lit(stage)
    return F.xxhash64(F.col("partition"), F.col("offset"), s)


def created_orders(accepted: DataFrame) -> DataFrame:
    """Accepted order records whose state is exactly CREATED."""
    return accepted.where(F.col("state") == F.lit(S.CREATED))


def with_stock(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``stock`` of the first catalog row named like the order's product."""
    stock = bounded_broadcast(first_by_name(catalog, ["stock"]).select(F.col("name").alias("_pname"), "stock"))
    return orders.join(stock, orders["product_name"] == stock["_pname"], "left").drop("_pname")


def with_balance(orders: DataFrame, wallets: DataFrame) -> DataFrame:
    """Add ``balance``: the first wallet of the order's user, else the opening 10,000."""
    bal = bounded_broadcast(
        first_by_name(wallets, ["balance"]).select(F.col("name").alias("_uname"), F.col("balance").alias("_bal"))
    )
    joined = orders.join(bal, orders["user_name"] == bal["_uname"], "left")
    return joined.withColumn("balance", F.coalesce(F.col("_bal"), F.lit(S.OPENING_BALANCE).cast("bigint"))).drop(
        "_uname", "_bal"
    )


def order_total() -> Column:
    """price * quantity, null when it does not fit 64 bits."""
    return F.try_multiply(F.col("product_price").cast("bigint"), F.col("quantity"))


def fraud_pass() -> Column:
    return ~F.col("is_fraud")


def inventory_pass() -> Column:
    """Stock of the named product covers the quantity; unknown products fail."""
    return F.coalesce(F.col("stock") >= F.col("quantity"), F.lit(False))


def credit_pass(basis: str = "unit") -> Column:
    """The balance covers the unit price, or with ``basis='total'`` price * quantity."""
    if basis == "unit":
        need = F.col("product_price").cast("bigint")
    elif basis == "total":
        need = order_total()
    else:
        raise ValueError(basis)
    return F.coalesce(F.col("balance") >= need, F.lit(False))


def fraud_verdicts(accepted: DataFrame) -> DataFrame:
    """One FraudService verdict per CREATED record: pass unless flagged as fraud."""
    return created_orders(accepted).select(
        *VERDICT_COLS,
        verdict_id(0).alias("verdict_id"),
        F.lit(S.FRAUD_RULE).alias("analysed_from"),
        "order_id",
        fraud_pass().alias("pass"),
    )


def inventory_verdicts(accepted: DataFrame, catalog: DataFrame) -> DataFrame:
    """One InventoryService verdict per CREATED record; stock is not reduced."""
    return with_stock(created_orders(accepted), catalog).select(
        *VERDICT_COLS,
        F.lit(S.INVENTORY_RULE).alias("analysed_from"),
        "order_id",
        inventory_pass().alias("pass"),
    )


def credit_verdicts(accepted: DataFrame, wallets: DataFrame, basis: str = "unit") -> DataFrame:
    """One FinancialService verdict per CREATED record, against opening balances."""
    return with_balance(created_orders(accepted), wallets).select(
        *VERDICT_COLS,
        F.lit(S.CREDIT_RULE).alias("analysed_from"),
        "order_id",
        "balance",
        credit_pass(basis).alias("pass"),
    )


def service_rules(basis: str = "unit") -> list[tuple[str, Column]]:
    """The fraud, stock and credit rules, in rule order."""
    return [(S.FRAUD_RULE, fraud_pass()), (S.INVENTORY_RULE, inventory_pass()), (S.CREDIT_RULE, credit_pass(basis))]


def apply_named_rules(accepted: DataFrame, catalog: DataFrame, wallets: DataFrame, named: Sequence[tuple[str, Column]]) -> DataFrame:
    """The verdict of each rule on every CREATED record, in one scan.

    A rule is a name and a condition on the order's columns, ``stock`` (of the order's product, null if unknown) and
    ``balance`` (of its user).  A condition that is null fails.  Columns: partition, offset, stage, key, ts, verdict_id,
    analysed_from, order_id, pass.  stage is the rule's position, from 0.
    """
    judged = with_balance(with_stock(created_orders(accepted), catalog), wallets)
    verdicts = [
        F.struct(F.lit(i), F.lit(name), F.coalesce(condition, F.lit(False))) for i, (name, condition) in enumerate(named)
    ]
    rows = F.array(*verdicts).cast("array<struct<stage:int,analysed_from:string,pass:boolean>>")
    return judged.select("partition", "offset", "key", "ts", "order_id", F.inline(rows)).select(
        "partition",
        "offset",
        "stage",
        "key",
        "ts",
        verdict_id(F.col("stage")).alias("verdict_id"),
        "analysed_from",
        "order_id",
        "pass",
    )


def apply_rules(accepted: DataFrame, catalog: DataFrame, wallets: DataFrame, basis: str = "unit") -> DataFrame:
    """The fraud (stage 0), stock (1) and credit (2) verdicts of every CREATED record."""
    return apply_named_rules(accepted, catalog, wallets, service_rules(basis))
