"""Builders of small raw logs and tables for the golden tests."""

from __future__ import annotations

import datetime as dt
import json

from orderflow import schemas as S

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def order(oid=7, user="Stag", product="sapato", price=11, quantity=1, state="CREATED", fraud=False, **extra):
    doc = {
        "id": oid,
        "user": {"id": 8, "name": user, "age": 30, "paymentMethods": []},
        "product": {"id": 0, "name": product, "price": price},
        "quantity": quantity,
        "state": state,
        "analysis": [],
        "isFraud": fraud,
    }
    doc.update(extra)
    return json.dumps(doc)


def verdict(rule, oid=7, passed=True, vid=1):
    return json.dumps({"id": vid, "analysedFrom": rule, "orderId": oid, "pass": passed})


def key_of(oid=7, user="Stag", product="sapato", fraud=False):
    return f"{oid}_{user}_{product}_{str(fraud).lower()}"


def raw_log(spark, rows):
    """rows: (key, value, seconds, partition, offset)."""
    data = [(k, v, at(t), p, o) for k, v, t, p, o in rows]
    return spark.createDataFrame(data, S.RAW_LOG)


def catalog(spark, rows):
    """rows: (id, name, price, stock, pos)."""
    return spark.createDataFrame(rows, "id bigint, name string, price int, stock bigint, pos bigint")


def wallets(spark, rows):
    """rows: (id, name, balance, pos)."""
    return spark.createDataFrame(rows, "id bigint, name string, balance bigint, pos bigint")
