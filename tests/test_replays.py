"""Command-log replays against hand-worked cases and a brute-force replay."""

from __future__ import annotations

import datetime as dt
import random

from orderflow.operators import catalog as cat_ops
from orderflow.plans import replays

T = dt.datetime(2026, 3, 2)
CATALOG = [(i, n, 11 * (i + 1), 50, i) for i, n in enumerate(["sapato", "celular", "curso", "abobrinha", "tenis", "sabao", "quadrado", "bola"])]


def _catalog(spark, rows=CATALOG):
    return spark.createDataFrame(rows, "id bigint, name string, price int, stock bigint, pos bigint")


def _commands(spark, rows):
    """rows: (seq, op, name, price, quantity)."""
    return spark.createDataFrame([(s, T, op, n, p, q) for s, op, n, p, q in rows], "seq bigint, ts timestamp, op string, name string, price int, quantity bigint")


def test_id_after_a_delete_and_same_price(spark):
    cmds = _commands(spark, [(1, "remove", "sapato", None, None), (2, "add", "pipa", 5, 10), (3, "reprice", "bola", 88, None)])
    table, rejects = replays.apply_product_commands(_catalog(spark), cmds)
    rows = {r.name: (r.id, r.pos, r.price, r.stock) for r in table.collect()}
    assert "sapato" not in rows and rows["pipa"] == (8, 8, 5, 10) and rows["bola"] == (7, 7, 88, 50)
    assert rejects.count() == 0


def test_removed_max_id_is_reused_but_pos_is_not(spark):
    cmds = _commands(spark, [(1, "add", "a", 1, 1), (2, "remove", "a", None, None), (3, "add", "b", 1, 1), (4, "restock", "zzz", None, 5)])
    table, rejects = replays.apply_product_commands(_catalog(spark), cmds)
    rows = {r.name: (r.id, r.pos) for r in table.collect()}
    assert rows["b"] == (8, 9)
    assert [r.seq for r in rejects.collect()] == [4]


def _brute(initial, commands):
    table = [dict(id=i, name=n, price=p, stock=s, pos=pos) for i, n, p, s, pos in initial]
    max_pos = max(r["pos"] for r in table)
    rejects = []
    for seq, op, name, price, qty in sorted(commands):
        match = sorted((r for r in table if r["name"] == name), key=lambda r: r["pos"])
        if op == "add":
            if price is None or qty is None:
                rejects.append(seq)
                continue
            max_pos += 1
            table.append(dict(id=max((r["id"] for r in table), default=-1) + 1, name=name, price=price, stock=qty, pos=max_pos))
        elif op == "remove":
            if match:
                table.remove(match[0])
        elif op == "restock":
            if not match or qty is None:
                rejects.append(seq)
            else:
                match[0]["stock"] += qty
        elif op == "reprice":
            if not match or price is None:
                rejects.append(seq)
            else:
                match[0]["price"] = price
    return sorted((r["pos"], r["id"], r["name"], r["price"], r["stock"]) for r in table), sorted(rejects)


def test_replay_matches_brute_force(spark):
    rnd = random.Random(11)
    names = ["a", "b", "c", "sapato", "bola"]
    cmds = []
    for seq in range(1, 160):
        op = rnd.choice(["add", "add", "remove", "remove", "restock", "reprice"])
        price = rnd.choice([None, 3, 7]) if op in ("add", "reprice") else None
        qty = rnd.choice([None, 1, 5]) if op in ("add", "restock") else None
        cmds.append((seq * 3, op, rnd.choice(names), price, qty))
    initial = CATALOG + [(2, "bola", 9, 1, 8)]
    table, rejects = replays.apply_product_commands(_catalog(spark, initial), _commands(spark, cmds))
    want_rows, want_rejects = _brute(initial, cmds)
    assert sorted(tuple(r) for r in table.select("pos", "id", "name", "price", "stock").collect()) == want_rows
    assert sorted(r.seq for r in rejects.collect()) == want_rejects


def _events(spark, rows):
    """rows: (seq, op, holder, contract_id)."""
    schema = "seq bigint, ts timestamp, op string, holder string, contract_id bigint, order_id bigint, products array<struct<product:struct<id:bigint,name:string,price:int>,quantity:bigint>>"
    return spark.createDataFrame([(s, T, op, h, c, 1 if op == "add" else None, None) for s, op, h, c in rows], schema)


def test_contract_lifecycle(spark):
    ev = _events(spark, [(1, "add", "Ana", 5), (2, "open", "Ana", None), (3, "add", "Ana", 5), (4, "cancel", "Ana", 5), (5, "cancel", "Ana", 5), (6, "add", "Ana", 6)])
    holders, contracts, rejects = replays.replay_contract_events(ev)
    assert [(r.holder_id, r.add_seq, r.contract_id, r.products) for r in contracts.collect()] == [(0, 6, 6, 0)]
    assert sorted(r.seq for r in rejects.collect()) == [1, 5]
    added, _ = cat_ops.add_contracts(ev)
    assert sorted(r.add_seq for r in added.collect()) == [1, 3, 6]
    remaining, cancel_rejects = cat_ops.cancel_contracts(ev)
    assert sorted(r.add_seq for r in remaining.collect()) == [6]
    assert cancel_rejects.count() == 0
    answers, _ = cat_ops.has_contract(ev)
    assert sorted((r.seq, r.held) for r in answers.collect()) == [(4, True), (5, True)]


def test_user_deletes_report_outcomes(spark):
    users = spark.createDataFrame(
        [(0, "Ana", 30, None, 0), (1, "Ana", 31, None, 1), (2, "Bo", 32, None, 2)],
        "id bigint, name string, age int, payment_methods array<struct<id:bigint,name:string>>, pos bigint",
    )
    cmds = spark.createDataFrame(
        [(1, T, "delete", "Ana", None, None), (2, T, "add", "Ana", 40, None), (3, T, "delete", "Ana", None, None), (4, T, "delete", "Ana", None, None), (5, T, "delete", "Zed", None, None)],
        "seq bigint, ts timestamp, op string, name string, age int, payment_methods array<struct<id:bigint,name:string>>",
    )
    table, outcomes = replays.apply_user_commands(users, cmds)
    assert sorted((r.pos, r.id, r.name) for r in table.collect()) == [(2, 2, "Bo")]
    assert sorted((r.seq, r.deleted, r.removed_pos) for r in outcomes.collect()) == [(1, True, 0), (3, True, 1), (4, True, 3), (5, False, None)]
    kept, bulk = cat_ops.delete_users(users, cmds)
    assert sorted((r.seq, r.deleted) for r in bulk.collect()) == [(1, True), (3, True), (4, False), (5, False)]


def test_catalog_replay_resumes_after_last_seq(spark, tmp_path, sf_small):
    import shutil

    from orderflow import jobs

    data = tmp_path / "data"
    data.mkdir()
    shutil.copy(f"{sf_small}/product_catalog.parquet", data / "product_catalog.parquet")
    commands = spark.read.parquet(f"{sf_small}/product_commands.parquet")
    seqs = sorted(r.seq for r in commands.select("seq").collect())
    cut = seqs[len(seqs) // 2]
    out = str(tmp_path / "out")
    commands.where(f"seq <= {cut}").write.parquet(str(data / "product_commands.parquet"))
    jobs.apply_product_commands(spark, str(data), out_dir=out)
    shutil.rmtree(data / "product_commands.parquet")
    commands.write.parquet(str(data / "product_commands.parquet"))
    resumed = jobs.apply_product_commands(spark, str(data), out_dir=out, resume=True)
    full = jobs.apply_product_commands(spark, str(data), out_dir=str(tmp_path / "full"))
    cols = ["pos", "id", "name", "price", "stock"]
    assert sorted(tuple(r) for r in resumed.select(*cols).collect()) == sorted(tuple(r) for r in full.select(*cols).collect())


def test_ids_in_many_segments_match_one_add_at_a_time(spark):
    rnd = random.Random(4)
    for lasting in (0.0, 0.3, 0.9):
        rows, alive, expected, ref = [], {}, {}, 0
        for i in rnd.sample(range(60), 8):
            rows.append([ref, i, None, None])
            alive[ref] = i
            ref += 1
        forever = {r for r in alive if rnd.random() < lasting / 2}
        for seq in range(1, 700):
            mortal = [r for r in alive if r not in forever]
            if mortal and rnd.random() < 0.5:
                gone = rnd.choice(mortal)
                del alive[gone]
                rows[gone][3] = seq
            else:
                rows.append([ref, None, seq, None])
                alive[ref] = expected[ref] = max(alive.values(), default=-1) + 1
                if rnd.random() < lasting:
                    forever.add(ref)
                ref += 1
        table = spark.createDataFrame(rows, "_ref bigint, id bigint, add_seq bigint, removed_seq bigint").repartition(3)
        assert {r["_ref"]: r.id for r in replays.assign_ids(table, chunk_size=64).collect()} == expected
