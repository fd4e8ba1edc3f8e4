"""Orders judged by the stock and balance of their moment, against a replay one event at a time."""

from __future__ import annotations

import os
import shutil

import pytest

from orderflow import jobs
from orderflow.session import read_table, run_dir
from orderflow.sources import logs

FIELDS = ["partition", "offset", "key", "stock", "balance", "stock_pass", "credit_pass", "finished"]


def replay(spark, folder):
    """The expected rows, catalog, rejected commands and balances by name."""
    products = [dict(r.asDict()) for r in read_table(spark, folder, "product_catalog").distinct().collect()]
    balances: dict[str, int] = {}
    for r in sorted(read_table(spark, folder, "wallet_balances").collect(), key=lambda r: r.pos):
        balances.setdefault(r.name, r.balance)
    events = [(r.ts, 0, r.seq, 0, r) for r in read_table(spark, folder, "product_commands").collect()]
    events += [(r.ts, 0, r.seq, 1, r) for r in read_table(spark, folder, "wallet_credits").collect()]
    orders = logs.accepted_orders(read_table(spark, folder, "order_log")).where("state = 'CREATED'").collect()
    events += [(r.ts, 1, r.partition, r.offset, r) for r in orders]
    last, rejects, rows = max(p["pos"] for p in products), [], []
    for _, rank, _, kind, e in sorted(events, key=lambda e: e[:4]):
        if rank == 0 and kind == 1:
            balances[e.name] = balances.get(e.name, 10_000) + e.amount
            continue
        name = e.product_name if rank else e.name
        own = min((p for p in products if p["name"] == name), key=lambda p: p["pos"], default=None)
        if rank:
            balance, stock = balances.get(e.user_name, 10_000), own and own["stock"]
            total, enough = e.product_price * e.quantity, own is not None and stock >= e.quantity
            done = enough and balance >= e.product_price and not e.is_fraud and -(2**63) <= total < 2**63
            balances[e.user_name] = balance - total if done else balance
            rows.append((e.partition, e.offset, e.key, stock, balance, enough, balance >= e.product_price, done))
        elif e.op == "add" and None not in (e.price, e.quantity):
            last += 1
            new = max((p["id"] for p in products), default=-1) + 1
            products.append({"pos": last, "id": new, "name": e.name, "price": e.price, "stock": e.quantity})
        elif e.op == "remove":
            products = [p for p in products if p is not own]
        elif e.op == "restock" and own and e.quantity is not None:
            own["stock"] += e.quantity
        elif e.op == "reprice" and own and e.price is not None:
            own["price"] = e.price
        else:
            rejects.append(e.seq)
    return rows, products, rejects, balances


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_rows_and_tables_are_those_of_a_replay(spark, request, folder):
    folder, out = request.getfixturevalue(folder), run_dir(spark, "test-live")
    found = jobs.order_replay_live_tables(spark, folder, out)
    rows, products, rejects, balances = replay(spark, folder)
    assert found.columns == FIELDS
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)
    columns = ("pos", "id", "name", "price", "stock")
    assert sorted(tuple(r[c] for c in columns) for r in spark.read.parquet(f"{out}/catalog").collect()) == sorted(tuple(p[c] for c in columns) for p in products)
    assert sorted(r.seq for r in spark.read.parquet(f"{out}/rejected_commands").collect()) == sorted(rejects)
    first: dict[str, int] = {}
    for r in sorted(spark.read.parquet(f"{out}/wallets").collect(), key=lambda r: r.pos):
        first.setdefault(r.name, r.balance)
    assert {name: first[name] for name in balances} == balances


def test_without_commands_it_is_the_serial_replay(spark, sf_small, tmp_path):
    for name in ("order_log", "product_catalog", "wallet_balances"):
        shutil.copy(os.path.join(sf_small, f"{name}.parquet"), tmp_path)
    for name in ("product_commands", "wallet_credits"):
        read_table(spark, sf_small, name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    columns = ["partition", "offset", "credit_pass", "finished"]
    live, serial = (job(spark, str(tmp_path)).select(columns) for job in (jobs.order_replay_live_tables, jobs.order_replay_serial))
    assert live.exceptAll(serial).count() == serial.exceptAll(live).count() == 0
