from __future__ import annotations

from orderflow.llm.substrings import count_repeats, remove_repeats

from .corpora import SPACED, corpus, frame


def brute_force(rows: list[tuple[int, str | None]], size: int) -> dict[int, tuple[int, int, str | None]]:
    words = {i: SPACED.findall(text or "") for i, text in rows}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for at in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][at : at + size]), i)
    out = {}
    for i, text in rows:
        own = words[i]
        gone = {at + j for at in range(len(own) - size + 1) if first[tuple(own[at : at + size])] < i for j in range(size)}
        out[i] = (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone) if gone else text)
    return out


def test_words_of_earlier_windows_go(spark):
    for seed, size in ((1, 13), (2, 4)):
        rows = corpus(seed)
        found = {r[0]: tuple(r)[1:] for r in count_repeats(frame(spark, rows), size).collect()}
        assert found == brute_force(rows, size)


def test_a_full_filter_only_costs_time(spark):
    rows = corpus(3)
    found = {r[0]: tuple(r)[1:] for r in count_repeats(frame(spark, rows), 5, filter_bits=64).collect()}
    assert found == brute_force(rows, 5)


def test_no_rows_and_rows_without_id(spark):
    assert count_repeats(frame(spark, [])).count() == 0
    text = " ".join(map(str, range(20)))
    rows = [(None, text), (7, text), (7, text), (8, text), (None, None)]
    found = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in count_repeats(frame(spark, rows)).collect())
    assert found == [(0, 0, 0), (0, 20, 0), (7, 20, 0), (7, 20, 0), (8, 20, 20)]


def test_other_columns_stay(spark):
    docs = frame(spark, corpus(4))
    kept = remove_repeats(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.drop("text").collect()) == sorted(docs.drop("text").collect())
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(map(str, count_repeats(docs).select("doc_id", "text").collect()))
