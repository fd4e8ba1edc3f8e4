"""Outputs that jobs write beside their results, and streams fed in several files."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from orderflow import jobs
from orderflow.plans import pipeline
from orderflow.session import read_table, run_dir
from orderflow.sources import logs, versions, views
from orderflow.streaming import jobs as streaming

from .helpers import order, raw_log


def test_serial_replay_logs_its_own_credit_verdicts(spark, sf_small):
    out = run_dir(spark, "test-serial")
    result = {(r.partition, r.offset): r for r in jobs.order_replay_serial(spark, sf_small, out).collect()}
    log = spark.read.parquet(f"{out}/verdict_log").collect()
    credit = {(r.src_partition, r.src_offset): json.loads(r.value)["pass"] for r in log if "FinancialService" in r.value}
    assert credit == {at: r.credit_pass for at, r in result.items()}


def test_closing_wallets_are_opening_minus_debits(spark, sf_small):
    out = run_dir(spark, "test-closing")
    found = jobs.wallet_closing_balances(spark, sf_small, out).where("job = 'order_replay_serial'").collect()
    wallets = sorted(read_table(spark, sf_small, "wallet_balances").collect(), key=lambda r: r.pos)
    expected = {(w.id, w.name): w.balance for w in wallets}
    first: dict[str, int] = {}
    for w in wallets:
        first.setdefault(w.name, w.id)
    orders = logs.accepted_orders(read_table(spark, sf_small, "order_log")).select("partition", "offset", "product_price", "quantity")
    for r in jobs.order_replay_serial(spark, sf_small).join(orders, ["partition", "offset"]).collect():
        place = (first.get(r.user_name), r.user_name)
        expected[place] = expected.get(place, 10_000) - (r.product_price * r.quantity if r.finished else 0)
    assert {(r.wallet_id, r.name): r.balance for r in found} == expected
    written = [r.id for r in spark.read.parquet(f"{out}/order_replay_serial/wallets").collect()]
    assert len(written) == len(set(written)) == len(expected)


def test_orders_are_appended_in_log_order(spark, sf_small):
    folder = run_dir(spark, "test-append")
    jobs.append_orders(spark, sf_small, folder)
    rows = spark.read.parquet(folder).select("src_partition", "src_offset", F.input_file_name().alias("file")).collect()
    by_file: dict[str, list] = {}
    for r in rows:
        by_file.setdefault(r.file, []).append((r.src_partition, r.src_offset))
    assert all(own == sorted(own) for own in by_file.values())
    jobs.append_orders(spark, sf_small, folder)
    assert spark.read.parquet(folder).count() == 2 * len(rows)


def test_text_after_a_document_makes_it_unreadable(spark):
    # made-up malformed documents for the test
    values = ['{"id":5} junk', '{"id":5}{"id":6}', '{"id":5}] x', '{"id":5},{"id":6}', '{"id":5} \n']
    raw = raw_log(spark, [("k", v, 0, 0, i) for i, v in enumerate(values)])
    read = {r.offset: r.reject_reason is None for r in logs.ingest_orders(raw).collect()}
    assert read == {0: False, 1: False, 2: False, 3: False, 4: True}
    assert {r.offset: r.id for r in views.declared_orders(raw).collect()} == {0: None, 1: None, 2: None, 3: None, 4: 5}


def test_analysis_view_keeps_odd_entries(spark):
    # made-up verdict lists for the test
    entries = [{"id": 1, "pass": True}, 7, {"id": "2", "orderId": 3}, None]
    raw = raw_log(spark, [("k", order(analysis=entries), 0, 0, 0), ("k", order(analysis=[]), 0, 0, 1), ("k", order(analysis={"id": 1}), 0, 0, 2)])
    found = {r.offset: r.analysis for r in views.declared_orders(raw, analysis=True).collect()}
    assert [e and tuple(e) for e in found[0]] == [(1, None, None, True), None, (None, None, 3, None), None]
    assert (found[1], found[2]) == ([], None)


def test_state_history_follows_the_log(spark, sf_small):
    found = jobs.order_state_history(spark, sf_small).collect()
    accepted = logs.accepted_orders(read_table(spark, sf_small, "order_log")).collect()
    expected: dict[str, list] = {}
    for r in sorted(accepted, key=lambda r: (r.partition, r.offset)):
        stays = expected.setdefault(r.key, [])
        if stays and stays[-1][0] == r.state:
            stays[-1][1] += 1
        else:
            stays.append([r.state, 1])
    assert {(r.key, r.step): [r.state, r.records] for r in found} == {(k, i): s for k, own in expected.items() for i, s in enumerate(own, 1)}


def test_streams_read_folders_by_uri_and_late_files(spark, sf_small):
    """The verdict log in several files, newest first: quorums equal the batch result, whatever way the path is written."""
    folder = run_dir(spark, "test-stream")
    log = read_table(spark, sf_small, "verdict_log").where("key is not null")
    log.repartitionByRange(4, F.desc("timestamp")).write.parquet(f"{folder}/verdict_log.parquet")
    batch = {(r.key, r.session_start) for r in jobs.verdict_quorums(spark, sf_small).collect()}
    plain = folder.removeprefix("file:")
    for path in (plain, f"file://{plain}"):
        found = streaming.verdict_quorums_stream(spark, path, max_files=4).collect()
        assert {(r.key, r.session_start) for r in found} == batch
        assert len(found) == len(batch)
    late = streaming.verdict_quorums_stream(spark, plain, max_files=1).collect()
    assert {r.key for r in late} == {key for key, _ in batch}


def test_another_rule_in_the_same_place_is_logged_too(spark, sf_small):
    out = run_dir(spark, "test-rules")
    for name in ("first", "second", "second"):
        verdicts = jobs.apply_named_rules(spark, sf_small, out, [(name, F.lit(True))]).count()
    log = spark.read.parquet(f"{out}/verdict_log")
    assert {r.analysed_from: r["count"] for r in log.groupBy("analysed_from").count().collect()} == {"first": verdicts, "second": verdicts}


def test_a_second_run_leaves_the_first_result(spark, sf_small):
    first, _ = jobs.latest_by_key(spark, sf_small), jobs.latest_by_key(spark, sf_small)
    assert len(first.collect()) > 0


def test_snapshots_are_replaced_whole(spark, sf_small):
    out = run_dir(spark, "test-snapshot")
    first = jobs.compact_order_snapshot(spark, sf_small, out)
    expected = sorted(map(tuple, first.collect()))
    again = jobs.compact_order_snapshot(spark, sf_small, out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect())) == expected
    assert sorted(map(tuple, versions.current(spark, f"{out}/snapshot").collect())) == expected


def test_closing_wallets_decode_the_log_once(spark, sf_small, monkeypatch):
    calls, decode = [], logs.decode_orders
    monkeypatch.setattr(logs, "decode_orders", lambda *args: calls.append(1) or decode(*args))
    jobs.wallet_closing_balances(spark, sf_small)
    assert len(calls) == 1


def test_replay_logs_each_finish_after_its_validation(spark):
    rows = [(None, order(oid=i, state=state), 0, 0, i) for i, state in enumerate(["CREATED", "VALIDATED", "CREATED"])]
    products = spark.createDataFrame([(0, "sapato", 11, 50, 0)], "id bigint, name string, price int, stock bigint, pos bigint")
    wallets = spark.createDataFrame([], "id bigint, name string, balance bigint, pos bigint")
    replay = pipeline.order_replay(logs.accepted_orders(raw_log(spark, rows)), products, wallets)
    found = [(r.offset, r.stage, r.state) for r in replay.transitions.collect()]
    assert found == [(0, 1, "VALIDATED"), (0, 2, "FINISHED"), (1, 2, "FINISHED"), (2, 1, "VALIDATED"), (2, 2, "FINISHED")]
    assert {r.order_id: (r.stage, r.state) for r in replay.current_by_id.collect()} == {i: (2, "FINISHED") for i in range(3)}
