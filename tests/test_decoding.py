"""Strict decoding of order and verdict documents, and the codec round trip."""

from __future__ import annotations

from collections import Counter

from orderflow.sources import logs, sinks

from .helpers import order, raw_log, verdict
from .oracle import _norm


def test_empty_document_takes_every_default(spark):
    df = logs.ingest_orders(raw_log(spark, [(None, "{}", 0, 0, 0)])).collect()[0]
    assert df.reject_reason is None
    assert df.key == "1_Marcos_vacas leiteiras_false"
    assert (df.user_age, df.quantity, df.state, df.is_fraud) == (34, 1, "CREATED", False)
    assert [tuple(m) for m in df.payment_methods] == [(1, "cartao")]
    assert (df.product_id, df.product_price) == (1, 22)
    assert df.analysis == []


def test_default_user_name_is_a_parameter(spark):
    row = logs.ingest_orders(raw_log(spark, [(None, '{"id": 3}', 0, 0, 0)]), default_user_name="Ana").collect()[0]
    assert row.user_name == "Ana" and row.key == "3_Ana_vacas leiteiras_false"


def test_bad_records_are_quarantined_with_a_reason(spark):
    # made-up malformed documents for the test
    rows = [
        ("k", "{bad", 0, 0, 0),
        ("k", '{"id":null}', 0, 0, 1),
        ("k", order(quantity="6"), 0, 0, 2),
        ("k", "[1, 2]", 0, 0, 3),
        ("k", order(quantity=2**63), 0, 0, 4),
        ("k", order(price=2**31), 0, 0, 5),
        ("k", order(analysis=[{"id": 1, "orderId": 7, "pass": True}]), 0, 0, 6),
        ("k", order(user=None), 0, 0, 7),
        ("k", order(state=" CREATED", extra_field="x" * 1000), 0, 0, 8),
    ]
    got = {r.offset: r for r in logs.ingest_orders(raw_log(spark, rows)).collect()}
    for off in range(8):
        assert got[off].reject_reason is not None, off
        assert got[off].order_id is None and got[off].state is None
    assert got[8].reject_reason is None and got[8].state == " CREATED"


def test_copies_count_once_and_key_is_derived_only_when_missing(spark):
    rows = [(None, order(), 0, 1, 5), (None, order(), 0, 1, 5), ("given", order(), 0, 1, 6)]
    got = {r.offset: r.key for r in logs.ingest_orders(raw_log(spark, rows)).collect()}
    assert got == {5: "7_Stag_sapato_false", 6: "given"}


def test_verdicts_require_rule_and_order_id(spark):
    rows = [
        ("k", verdict("FraudService"), 0, 0, 0),
        ("k", '{"id": 1, "orderId": 7, "pass": true}', 0, 0, 1),
        ("k", '{"id": 1, "analysedFrom": "FraudService", "pass": true}', 0, 0, 2),
        ("k", '{"analysedFrom": "FraudService", "orderId": 7, "pass": "true"}', 0, 0, 3),
        ("k", '{"analysedFrom": "FraudService", "orderId": 7}', 0, 0, 4),
    ]
    got = {r.offset: r for r in logs.ingest_verdicts(raw_log(spark, rows)).collect()}
    assert got[0].reject_reason is None and got[0].pass_ if hasattr(got[0], "pass_") else got[0]["pass"]
    assert [got[i].reject_reason is not None for i in (1, 2, 3)] == [True, True, True]
    assert got[4].reject_reason is None and got[4]["pass"] is False and got[4].verdict_id == 1


def _rows(df, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def test_encoded_orders_read_back_unchanged(spark, sf_odd):
    raw = spark.read.parquet(f"{sf_odd}/order_log.parquet")
    accepted = logs.accepted_orders(raw)
    back = logs.accepted_orders(sinks.as_raw_log(sinks.encode_orders(accepted)))
    cols = [c for c in accepted.columns if c != "key"]
    assert _rows(back, cols) == _rows(accepted, cols)


def test_encoded_verdicts_read_back_unchanged(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/verdict_log.parquet")
    accepted = logs.accepted_verdicts(raw)
    back = logs.accepted_verdicts(sinks.as_raw_log(sinks.encode_verdicts(accepted)))
    assert _rows(back, accepted.columns) == _rows(accepted, accepted.columns)


def test_a_document_decodes_alike_however_it_is_written(spark):
    # made-up documents for the test, some of them deliberately malformed
    plain = '{"id":1,"analysedFrom":"FraudService","orderId":7,"pass":true}'
    same = [plain, plain.replace(",", ", "), '{"pass":true,"orderId":7,"analysedFrom":"FraudService","id":1}', plain.replace("Fraud", "\\u0046raud")]
    bad = [
        plain + "x",
        plain + plain,
        f"[{plain}]",
        plain.replace('"FraudService"', "5"),
        plain.replace('"FraudService"', "null"),
        plain.replace("7", '"7"'),
        plain.replace("7", "7.0"),
        plain.replace("true", "null"),
        plain.replace('"pass"', '"id":2,"pass"'),
    ]
    null_named = plain.replace("FraudService", "null")
    texts = [*same, null_named, *bad]
    got = sorted(logs.ingest_verdicts(raw_log(spark, [("k", text, 0, 0, i) for i, text in enumerate(texts)])).collect(), key=lambda r: r.offset)
    assert {(r.verdict_id, r.analysed_from, r.order_id, r["pass"], r.reject_reason) for r in got[:4]} == {(1, "FraudService", 7, True, None)}
    assert got[4].analysed_from == "null" and got[4].reject_reason is None
    assert all(r.reject_reason is not None and r.verdict_id is None for r in got[5:])


def test_larger_verdict_logs_are_dealt_over_more_tasks(spark):
    rows = [(f"k{i}", verdict("FraudService"), 0, 0, i) for i in range(40)]
    keyed = logs.keyed_verdicts(raw_log(spark, rows), rows_per_task=4)
    assert keyed.rdd.getNumPartitions() == 10 and keyed.count() == 40


def test_larger_order_logs_are_dealt_over_more_tasks(spark):
    rows = [(f"k{i % 30}", order(), 0, 0, i % 30) for i in range(40)]
    orders = logs.ingest_orders(raw_log(spark, rows), rows_per_task=4)
    assert orders.rdd.getNumPartitions() == 10 and orders.count() == 30
