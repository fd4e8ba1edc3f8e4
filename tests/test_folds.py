"""Ordered folds and running aggregates against brute-force Python."""

from __future__ import annotations

import random
import time

import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderflow.functions.fold import _chunk_starts, guarded_fold
from orderflow.functions.prefix import dense_number, running, time_chunk
from orderflow.plans import pipeline
from orderflow.sources import logs

from .helpers import at, catalog, order, raw_log, wallets


def test_serial_settlement_sees_earlier_debits(spark):
    rows = [(None, order(oid=i, user="U", product="bola", price=88, quantity=50), i, 0, i) for i in range(4)]
    accepted = logs.accepted_orders(raw_log(spark, rows))
    cat = catalog(spark, [(7, "bola", 88, 50, 0)])
    got = sorted((r.offset, r.finished, r.balance_after) for r in pipeline.order_replay_serial(accepted, cat, wallets(spark, [])).collect())
    assert got == [(0, True, 5600), (1, True, 1200), (2, True, -3200), (3, False, -3200)]


def test_chunked_running_sum_and_max_match_a_plain_window(spark):
    rnd = random.Random(7)
    data = [(rnd.choice("abc"), at(rnd.randint(0, 20000)), i, rnd.randint(-50, 50)) for i in range(600)]
    df = spark.createDataFrame(data, "g string, ts timestamp, o bigint, v bigint")
    w = Window.partitionBy("g").orderBy("ts", "o")
    want = df.withColumn("s", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "m", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    got = running(df, ["g"], ["ts", "o"], "v", F.floor(F.unix_seconds("ts") / 977), "s")
    got = running(got, ["g"], ["ts", "o"], "v", F.floor(F.unix_seconds("ts") / 3001), "m", op="max", inclusive=False)
    assert got.select("o", "s", "m").exceptAll(want.select("o", "s", "m")).count() == 0


def test_dense_numbering_is_gapless_in_order(spark):
    rnd = random.Random(3)
    seqs = rnd.sample(range(10**6), 500)
    df = spark.createDataFrame([(s,) for s in seqs], "seq bigint")
    got = {r.seq: r.n for r in dense_number(df, "seq", "n", chunk_size=1000).collect()}
    assert got == {s: i + 1 for i, s in enumerate(sorted(seqs))}


def test_guarded_fold_matches_one_event_at_a_time(spark):
    rnd = random.Random(5)
    starts = {"a": 100, "b": 3, "c": None, "d": 2**62, "e": -5}
    rows = []
    for i in range(4000):
        group = rnd.choice("aaaaabcde")
        take = rnd.choice((None, 0, -3, -40, 1, 2, 30, 90, 2**62 if group == "d" else 5, -(2**62) if group == "d" else 7))
        rows.append((group, at(rnd.randrange(2000)), i, starts[group], rnd.choice((None, 0, take, 50)), take, "x"))
    df = spark.createDataFrame(rows, "g string, ts timestamp, o bigint, start bigint, need bigint, take bigint, before_name string").repartition(5)
    expected, values = {}, dict(starts)
    for group, _, o, _, need, take, _ in sorted(rows, key=lambda r: r[1:3]):
        value = values[group]
        ok = None not in (value, take) and (need is None or value >= need) and -(2**63) <= value - take < 2**63
        values[group] = value - take if ok else value
        expected[o] = (value, ok, values[group])
    for seconds in (10, 100_000):
        folded = guarded_fold(df, "g", ["ts", "o"], time_chunk("ts", seconds), F.col("start"), F.col("need"), F.col("take"))
        assert {r.o: (r.before, r.applied, r.after) for r in folded.collect()} == expected
        assert folded.columns[:-3] == df.columns


def test_a_group_of_many_short_chunks_is_passed_over_quickly():
    """50,000 minutes of one order each: the time is for work on each order, not for building arrays of one."""
    n = 50_000
    ones = pa.array([[1]] * n, pa.list_(pa.int64()))
    columns = {"_group": pa.array(["U"] * n), "_chunk": pa.array(range(n)), "_start": pa.array([100] * n), "_needs": ones, "_takes": ones}
    began = time.process_time()
    starts = [v for b in _chunk_starts(iter([pa.RecordBatch.from_pydict(columns)])) for v in b["_start"].to_pylist()]
    assert time.process_time() - began < 2
    assert starts == [max(0, 100 - i) for i in range(n)]
