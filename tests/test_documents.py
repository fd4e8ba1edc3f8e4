"""Contract and payment method documents load back to what was exported, with defaults for what is missing."""

from __future__ import annotations

import json

from orderflow.sources import entities, logs

from .helpers import key_of, order, raw_log

USERS = "pos bigint, id bigint, name string, age int, payment_methods array<struct<id:bigint,name:string>>"
EVENTS = (
    "seq bigint, op string, holder string, contract_id bigint, order_id bigint, "
    "products array<struct<product:struct<id:bigint,name:string,price:int>,quantity:bigint>>"
)


def test_payment_methods_round_trip(spark):
    rows = [
        (0, 5, "Ana", 30, [(3, " Pix é "), (3, " Pix é "), None, (None, "boleto"), (4, None)]),
        (1, 6, "Bia", None, None),
        (2, 7, "Caio", 20, []),
    ]
    loaded = entities.load_payment_methods(entities.export_payment_methods(spark.createDataFrame(rows, USERS)))
    got = sorted((r.pos, r.position, r.method_id, r.name) for r in loaded.collect())
    assert got == [
        (0, 0, 3, " Pix é "), (0, 1, 3, " Pix é "), (0, 2, 1, "cartao"), (0, 3, 1, "boleto"), (0, 4, 4, "cartao"),
        (1, 0, 1, "cartao"),
    ]
    assert all(set(json.loads(r.document)) == {"id", "name"} for r in loaded.collect())


def test_contracts_round_trip(spark):
    users = spark.createDataFrame([(4, 9, "Ana", 50, None), (2, 8, "Ana", None, [(3, "pix")])], USERS)
    log = raw_log(spark, [
        (key_of(7), order(7), 0, 0, 1),
        (key_of(7), order(7, state="FINISHED"), 1, 0, 2),
        (key_of(8), order(8), 2, 0, 3),
    ])
    items = [((1, 'meia "azul"', 5), 2), ((1, 'meia "azul"', 5), 2), (None, None), None]
    events = spark.createDataFrame([
        (1, "open", "Ana", None, None, None),
        (2, "add", "Ana", 70, 7, items),
        (3, "add", "nobody ", None, 99, None),
        (4, "cancel", "Ana", 70, None, None),
        (5, "add", "Ana", 71, None, []),
    ], EVENTS)
    loaded = entities.load_contracts(entities.export_contracts(events, users, logs.accepted_orders(log)))
    rows = {r.seq: r for r in loaded.collect()}
    assert {s: (r.contract_id, r.user_id, r.user_name, r.order_id, r.order_state) for s, r in rows.items()} == {
        2: (70, 8, "Ana", 7, "FINISHED"),
        3: (1, 1, "nobody ", 99, "CREATED"),
        5: (71, 8, "Ana", 1, "CREATED"),
    }
    default = ((1, "vacas leiteiras", 22), 1)
    found = {s: [(tuple(p.product), p.quantity) for p in r.products] for s, r in rows.items()}
    assert found == {2: [((1, 'meia "azul"', 5), 2)] * 2 + [default] * 2, 3: [default], 5: []}
    document = json.loads(rows[2].document)
    assert set(document) == {"id", "user", "order", "products"}
    assert document["user"] == {"id": 8, "name": "Ana", "age": 34, "paymentMethods": [{"id": 3, "name": "pix"}]}
    assert document["order"]["user"]["name"] == "Stag"
