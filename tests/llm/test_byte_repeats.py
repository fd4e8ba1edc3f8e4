from __future__ import annotations

import random

import numpy as np

from orderflow.llm.byte_repeats import remove_repeated_bytes
from orderflow.llm.suffix_merge import repeated_intervals

from .corpora import corpus, frame


def brute_force(rows: list[tuple[int, str | None]], size: int) -> dict[int, tuple]:
    texts = {i: (text or "").encode() for i, text in rows}
    first: dict[bytes, int] = {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - size + 1):
            first.setdefault(texts[i][at : at + size], i)
    out = {}
    for i, text in texts.items():
        lost = np.zeros(len(text) + 2, dtype=bool)
        for at in range(len(text) - size + 1):
            if first[text[at : at + size]] < i:
                lost[at + 1 : at + size + 1] = True
        out[i] = (len(text), int(lost.sum()), int(np.count_nonzero(np.diff(lost)) // 2), bytes(b for b, gone in zip(text, lost[1:]) if not gone))
    return out


def test_bytes_of_earlier_strings_go(spark):
    for seed, size in ((1, 50), (2, 12)):
        rows = corpus(seed)
        found = {r[0]: tuple(r)[1:4] + (bytes(r[4]),) for r in remove_repeated_bytes(frame(spark, rows), size).collect()}
        assert found == brute_force(rows, size)


def test_intervals_equal_sorting():
    rng = random.Random(1)
    for size, shard in ((1, 10), (3, 40), (7, 1 << 16), (7, 1)):
        strings = [bytes(rng.choice(b"\0ab\xff") for _ in range(rng.randrange(0, 30))) for _ in range(50)]
        string, offset, first = repeated_intervals(strings, size, shard)
        groups = np.split(np.arange(len(string)), first[1:])
        found = sorted((strings[string[g[0]]][offset[g[0]] :][:size], sorted((int(string[i]), int(offset[i])) for i in g)) for g in groups if len(g))
        expected: dict[bytes, list] = {}
        for i, text in enumerate(strings):
            for at in range(len(text) - size + 1):
                expected.setdefault(text[at : at + size], []).append((i, at))
        assert found == sorted(expected.items())


def test_no_rows_and_rows_without_id(spark):
    assert remove_repeated_bytes(frame(spark, [])).count() == 0
    text = " ".join(map(str, range(60)))
    rows = [(None, text), (7, text), (7, "x" + text), (8, text), (9, None)]
    found = sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_bytes(frame(spark, rows)).collect())
    assert found == [(0, 169, 0, 0), (7, 169, 0, 0), (7, 170, 0, 0), (8, 169, 169, 1), (9, 0, 0, 0)]
