from __future__ import annotations

import random

import numpy as np

from orderflow.llm.similar_sets import signatures, similar_groups, sketch

from .corpora import SPACED, corpus, frame, lower


def brute_force(rows: list[tuple[int, str | None]], size: int = 5, percent: int = 80) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        words = SPACED.findall(lower(text or ""))
        sets[i] = {tuple(words[at : at + size]) for at in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_groups_equal_brute_force(spark):
    for seed in (1, 2):
        rows = corpus(seed)
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(frame(spark, rows)).collect()}
        assert found == brute_force(rows)


def test_a_chain_is_one_group(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(900 - i, " ".join(words[3 * i : 3 * i + 100])) for i in range(60)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(frame(spark, rows)).collect()}
    assert found == brute_force(rows)
    assert {c for _, c in found.values()} == {841}


def test_similar_sets_share_a_signature_whatever_is_frequent():
    rng, none = random.Random(5), np.zeros(0, dtype=np.uint64)
    for _ in range(3000):
        n = rng.choice((1, 2, 4, 5, 7, 9, 12, 20, 60, 300))
        a = {rng.getrandbits(64) for _ in range(n)}
        b = set(a)
        while True:
            nearer = set(b)
            nearer.discard(rng.choice(sorted(b))) if rng.random() < 0.5 and len(b) > 1 else nearer.add(rng.getrandbits(64))
            if 100 * len(a & nearer) < 80 * len(a | nearer):
                break
            b = nearer
        often = np.sort(np.array(rng.sample(sorted(a), rng.choice((0, n // 2, n))), dtype=np.uint64))
        for frequent in (none, often):
            x, y = (signatures(np.sort(np.array(sorted(s), dtype=np.uint64)), frequent) for s in (a, b))
            assert len(np.intersect1d(x, y))


def test_no_rows_and_rows_without_id(spark):
    assert similar_groups(frame(spark, [])).count() == 0
    rows = [(None, "a b c d e f"), (4, "A b c d e f"), (4, "a b c d e f"), (9, "a b c d e f"), (2, None), (3, "")]
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in similar_groups(frame(spark, rows)).collect())
    assert found == [(0, 2, None), (2, 0, 2), (3, 0, 3), (4, 2, 4), (4, 2, 4), (9, 2, 4)]


def test_sketches_never_tell_more_differences_than_there_are():
    rng = np.random.default_rng(3)
    for common, own in ((0, 1), (5, 0), (40, 9), (3000, 700)):
        shared = rng.integers(0, 2**63, common, dtype=np.uint64)
        x, y = (sketch(np.concatenate([shared, rng.integers(0, 2**63, own, dtype=np.uint64)])) for _ in range(2))
        assert int(np.bitwise_count(x.view(np.uint64) ^ y.view(np.uint64)).sum()) <= 2 * own
