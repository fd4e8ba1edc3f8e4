"""Boundary cases of sessions, quorums, validation, rules and lookups,
worked out by hand."""

from __future__ import annotations

from orderflow.functions.keys import is_terminal, state_rank
from orderflow.operators import lookups, rules, sessions, tables, validation
from orderflow.plans import pipeline
from orderflow.sources import logs

from .helpers import catalog, key_of, order, raw_log, verdict, wallets


def _verdicts(spark, rows):
    return logs.keyed_verdicts(raw_log(spark, rows))


def test_sessions_split_only_beyond_the_gap(spark):
    k1, k2 = "a", "b"
    rows = [
        (k1, verdict("FraudService"), 0, 0, 0),
        (k1, verdict("InventoryService"), 300, 0, 1),
        (k2, verdict("FraudService"), 0, 0, 2),
        (k2, verdict("InventoryService"), 300.001, 0, 3),
    ]
    got = sorted((r.key, r.verdicts) for r in sessions.session_pass_counts(_verdicts(spark, rows)).collect())
    assert got == [("a", 2), ("b", 1), ("b", 1)]


def test_late_verdict_bridges_sessions(spark):
    rows = [("a", verdict("R1"), 0, 0, 0), ("a", verdict("R2"), 600, 0, 1), ("a", verdict("R3"), 300, 0, 2)]
    q = sessions.verdict_quorums(_verdicts(spark, rows)).collect()
    assert len(q) == 1 and q[0].passes == 3


def test_quorum_counts_records_or_distinct_rules(spark):
    # two submissions of one fraudulent order: four passes from two rules twice
    k = key_of(fraud=True)
    rows = [
        (k, verdict("InventoryService"), 0, 0, 0),
        (k, verdict("FinancialService"), 0, 0, 1),
        (k, verdict("FraudService", passed=False), 0, 0, 2),
        (k, verdict("InventoryService"), 1, 0, 3),
        (k, verdict("FinancialService"), 1, 0, 4),
    ]
    v = _verdicts(spark, rows)
    q = sessions.verdict_quorums(v).collect()
    assert len(q) == 1 and q[0].passes == 4
    assert sessions.quorum_by_distinct_rules(v).count() == 0


def test_validation_band_is_inclusive(spark):
    orders = logs.accepted_orders(raw_log(spark, [(None, order(), 0, 0, 0), (None, order(oid=8), 0, 0, 1)]))
    k7, k8 = key_of(7), key_of(8)
    rows = [(k7, verdict(r), 300, 1, i) for i, r in enumerate(["A", "B", "C"])]
    rows += [(k8, verdict(r), 301, 1, 10 + i) for i, r in enumerate(["A", "B", "C"])]
    q = sessions.verdict_quorums(_verdicts(spark, rows))
    got = validation.validate_orders(q, orders).collect()
    assert [(r.key, r.state) for r in got] == [(k7, "VALIDATED")]


def test_stock_and_credit_boundaries(spark):
    rows = [
        (None, order(oid=1, user="A", quantity=50, price=11), 0, 0, 0),
        (None, order(oid=2, user="B", quantity=51, price=11), 0, 0, 1),
        (None, order(oid=3, user="Nobody", product="unknown", quantity=-1, price=11), 0, 0, 2),
    ]
    accepted = logs.accepted_orders(raw_log(spark, rows))
    cat = catalog(spark, [(0, "sapato", 11, 50, 0), (9, "sapato", 11, 0, 1)])
    wal = wallets(spark, [(0, "A", 11, 0), (1, "B", 10, 1)])
    v = {(r.offset, r.stage): r["pass"] for r in rules.apply_rules(accepted, cat, wal).collect()}
    assert [v[(0, 1)], v[(1, 1)], v[(2, 1)]] == [True, False, False]
    assert [v[(0, 2)], v[(1, 2)], v[(2, 2)]] == [True, False, True]


def test_state_rank_and_terminal_states(spark):
    df = spark.createDataFrame([(s,) for s in ["FINISHED", "finished", "failed: x", "FAIL_VALIDATION_FRAUD", " CREATED", "VALIDATED"]], "state string")
    got = {r.state: (r.t, r.r) for r in df.select("state", is_terminal().alias("t"), state_rank().alias("r")).collect()}
    assert got == {
        "FINISHED": (True, 2),
        "finished": (False, -1),
        "failed: x": (True, 2),
        "FAIL_VALIDATION_FRAUD": (False, -1),
        " CREATED": (False, -1),
        "VALIDATED": (False, 1),
    }


def test_latest_and_furthest_state(spark):
    rows = [("k", order(state="FINISHED"), 0, 0, 0), ("k", order(state="CREATED"), 0, 0, 1)]
    accepted = logs.accepted_orders(raw_log(spark, rows))
    assert tables.latest_by_key(accepted).collect()[0].state == "CREATED"
    assert tables.furthest_state(accepted).collect()[0].state == "FINISHED"


def test_multi_get_keeps_position_and_repeats(spark):
    accepted = logs.accepted_orders(raw_log(spark, [(None, order(oid=7), 0, 0, 0)]))
    reqs = spark.createDataFrame([(1, "/order/multi/7-9-7"), (2, "/order/multi/7--x"), (3, "/order/ 7")], "request_id bigint, path string")
    got = sorted((r.request_id, r.position, r.id_text, r.found) for r in lookups.orders_by_ids(reqs, tables.latest_by_id(accepted)).collect())
    assert got == [(1, 0, "7", True), (1, 1, "9", False), (1, 2, "7", True), (2, 0, "7", True), (2, 1, "", False), (2, 2, "x", False)]
    assert lookups.order_by_id(reqs, tables.latest_by_id(accepted)).count() == 0


def test_user_product_route_decodes_names(spark):
    accepted = logs.accepted_orders(raw_log(spark, [(None, order(user="Ana Lima+"), 0, 0, 0)]))
    current = tables.latest_by_key(accepted, ["partition", "offset", *tables.PAYLOAD])
    reqs = spark.createDataFrame([(1, "/u/Ana%20Lima+/order/product/0"), (2, "/u/ana%20lima+/order/product/0")], "request_id bigint, path string")
    assert [r.request_id for r in lookups.orders_by_user_product(reqs, current).collect()] == [1]


def test_replay_happy_path_and_fraud(spark):
    rows = [(None, order(), 0, 0, 0), (None, order(oid=8, fraud=True), 0, 0, 1)]
    accepted = logs.accepted_orders(raw_log(spark, rows))
    cat = catalog(spark, [(0, "sapato", 11, 50, 0)])
    r = pipeline.order_replay(accepted, cat, wallets(spark, []), failures=True)
    states = {row.key: row.state for row in r.current.collect()}
    assert states == {key_of(7): "FINISHED", key_of(8, fraud=True): "FAILED: FraudService"}
    assert [(x.user_name, x.balance_after) for x in r.ledger.collect()] == [("Stag", 9989)]
