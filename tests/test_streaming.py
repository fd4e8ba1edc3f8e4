"""Streaming jobs equal their batch forms, also across a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from orderflow import jobs
from orderflow.streaming import jobs as streaming

from .helpers import order, raw_log, verdict
from .oracle import _norm

SIDE_TABLES = ["product_catalog", "wallet_balances"]


def _write_split(src: str, dst_dir: str, parts: int, upto: int | None = None) -> None:
    """Write the orders log as ``parts`` files cut by timestamp, oldest first."""
    table = pq.read_table(os.path.join(src, "order_log.parquet")).sort_by([("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")])
    os.makedirs(dst_dir, exist_ok=True)
    n = table.num_rows
    for i in range(parts if upto is None else upto):
        path = os.path.join(dst_dir, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), path)
            os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


@pytest.fixture(scope="module")
def split_dir(sf_small):
    root = tempfile.mkdtemp(prefix="orderflow-stream-test-")
    for t in SIDE_TABLES:
        shutil.copy(os.path.join(sf_small, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    _write_split(sf_small, os.path.join(root, "order_log.parquet"), 3)
    return root


def _rows(df, cols):
    return sorted(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def test_order_stream_equals_serial_replay(spark, split_dir):
    out = tempfile.mkdtemp(prefix="orderflow-out-")
    got = streaming.order_stream(spark, split_dir, out_dir=out, max_files=1)
    want = jobs.order_replay_serial(spark, split_dir)
    assert _rows(got, want.columns) == _rows(want, want.columns)
    by_key, _ = streaming.order_stream_tables(spark, out)
    assert by_key.count() > 0


def test_order_stream_restart_gives_the_same_rows(spark, sf_small, split_dir):
    root = tempfile.mkdtemp(prefix="orderflow-restart-")
    for t in SIDE_TABLES:
        shutil.copy(os.path.join(sf_small, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    log_dir = os.path.join(root, "order_log.parquet")
    out = tempfile.mkdtemp(prefix="orderflow-out-")
    _write_split(sf_small, log_dir, 3, upto=2)
    first = streaming.order_stream(spark, root, out_dir=out, max_files=1).count()
    _write_split(sf_small, log_dir, 3)
    got = streaming.order_stream(spark, root, out_dir=out, max_files=1)
    want = jobs.order_replay_serial(spark, split_dir)
    assert 0 < first < got.count()
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_wallet_debits_stream_equals_batch(spark, split_dir):
    got = streaming.wallet_debits_stream(spark, split_dir, out_dir=tempfile.mkdtemp(prefix="orderflow-out-"), max_files=1)
    want = jobs.debit_wallets(spark, split_dir, out_dir=tempfile.mkdtemp(prefix="orderflow-out-"))
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_reserve_stock_stream_equals_batch(spark, split_dir):
    got = streaming.reserve_stock_stream(spark, split_dir, out_dir=tempfile.mkdtemp(prefix="orderflow-out-"), max_files=1)
    want = jobs.reserve_stock(spark, split_dir, out_dir=tempfile.mkdtemp(prefix="orderflow-out-"))
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_current_orders_stream_equals_latest_by_key(spark, split_dir):
    got = streaming.current_orders_stream(spark, split_dir, out_dir=tempfile.mkdtemp(prefix="orderflow-out-"), max_files=1)
    want = jobs.latest_by_key(spark, split_dir, out_dir=tempfile.mkdtemp(prefix="orderflow-out-"))
    assert _rows(got, got.columns) == _rows(want, got.columns)


def test_rule_verdicts_and_push_query_equal_batch(spark, split_dir):
    got = streaming.rule_verdicts_stream(spark, split_dir, out_dir=tempfile.mkdtemp(prefix="orderflow-out-"), max_files=1)
    want = jobs.apply_rules(spark, split_dir, out_dir=tempfile.mkdtemp(prefix="orderflow-out-"))
    assert _rows(got, want.columns) == _rows(want, want.columns)
    pushed = streaming.push_query_orders(spark, split_dir, out_dir=tempfile.mkdtemp(prefix="orderflow-out-"), max_files=1)
    view = jobs.declared_order_view(spark, split_dir)
    assert _rows(pushed, view.columns) == _rows(view, view.columns)


def test_compacted_tables_equal_the_change_logs(spark, split_dir):
    out = tempfile.mkdtemp(prefix="orderflow-out-")
    before = streaming.current_orders_stream(spark, split_dir, out_dir=out, max_files=1)
    want_key = _rows(before, before.columns)
    want_id = _rows(streaming.current_by_id(spark, out), ["order_id", "key", "partition", "offset", "state"])
    streaming.compact_current_tables(spark, out)
    assert _rows(streaming.current_by_key(spark, out), before.columns) == want_key
    assert _rows(streaming.current_by_id(spark, out), ["order_id", "key", "partition", "offset", "state"]) == want_id
    want = jobs.latest_by_id(spark, split_dir, out_dir=tempfile.mkdtemp(prefix="orderflow-out-"))
    assert want_id == _rows(want, ["order_id", "key", "partition", "offset", "state"])


def test_streamed_tables_hold_the_latest_records(spark, sf_small):
    rows = streaming.current_order_tables(spark, sf_small).collect()
    assert {r.state for r in rows if r.stage == 2} == {"FINISHED"} and {r.stage for r in rows} == {0, 2}
    for lookup, latest, column in (("key", jobs.latest_by_key, "key"), ("id", jobs.latest_by_id, "order_id")):
        found = sorted((r.lookup_value, r.partition, r.offset) for r in rows if r.lookup == lookup)
        assert found == sorted((str(r[column]), r.partition, r.offset) for r in latest(spark, sf_small).collect())


def test_streamed_sessions_equal_the_batch_ones(spark, sf_small, tmp_path):
    table = pq.read_table(os.path.join(sf_small, "verdict_log.parquet"))
    (tmp_path / "verdict_log.parquet").mkdir()
    for i in range(3):  # late verdicts come in later files
        pq.write_table(table.take(list(range(i, table.num_rows, 3))), tmp_path / "verdict_log.parquet" / f"part-{i}.parquet")
    got = streaming.session_pass_counts_stream(spark, str(tmp_path), max_files=1)
    want = jobs.session_pass_counts(spark, sf_small)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_late_verdicts_neither_repeat_nor_lose_a_quorum(spark, tmp_path):
    """Made-up verdicts of one key: three passes, then late ones within their session, then a second session."""
    log = str(tmp_path / "verdict_log.parquet")
    for batch, times in enumerate(((0, 10, 20), (5, 15), (1000, 1010), (1005,))):
        rows = [("k", verdict("R"), at, 0, 10 * batch + i) for i, at in enumerate(times)]
        raw_log(spark, rows + rows[:1]).coalesce(1).write.mode("append").parquet(log)
        found = streaming.verdict_quorums_stream(spark, str(tmp_path), out_dir=str(tmp_path / "out")).collect()
        assert len(found) == (1 if batch < 3 else 2)
    assert sorted(r.passes_at_quorum for r in found) == [3, 3]


def test_streamed_validation_equals_the_batch_one(spark, sf_small):
    got = streaming.validate_orders_stream(spark, sf_small)
    want = jobs.validate_orders(spark, sf_small)
    place = ["key", "partition", "offset"]
    assert _rows(got, place) == _rows(want, place)


def test_orders_and_quorums_pair_once_in_whatever_order_they_come(spark, tmp_path):
    """Made-up orders of one key: before its quorum, at it, copied, and after it in a later run; one is too far away."""
    orders, verdicts = str(tmp_path / "order_log.parquet"), str(tmp_path / "verdict_log.parquet")
    steps = [([0, 900], [], []), ([10], [10, 20, 30], [0, 10]), ([10, 40], [], [0, 10, 40]), ([], [35], [0, 10, 40])]
    for batch, (ordered, judged, want) in enumerate(steps):
        raw_log(spark, [("k", order(), at, 0, at) for at in ordered]).coalesce(1).write.mode("append").parquet(orders)
        raw_log(spark, [("k", verdict("R"), at, 0, at) for at in judged]).coalesce(1).write.mode("append").parquet(verdicts)
        found = streaming.validate_orders_stream(spark, str(tmp_path), out_dir=str(tmp_path / "out")).collect()
        assert sorted(r.offset for r in found) == want, batch
