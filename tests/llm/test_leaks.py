from __future__ import annotations

import random

from orderflow.llm.leaks import find_leaks, remove_leaks

from .corpora import PLAIN, corpus, frame, lower, prose


def items_and_docs(seed: int) -> tuple[list, list]:
    rng = random.Random(seed)
    items = [(i, prose(rng, rng.choice((1, 2, 3, 9, 10, 11, 30, 60)))) for i in range(40)] + [(100, None), (101, "..."), (None, "ka r"), (102, "Unseen words")]
    docs = [(i, text) for i, text in corpus(seed)]
    for n in range(40):
        words = items[rng.randrange(40)][1].split(" ")
        at = rng.randrange(len(words))
        docs.append((20_000 + n, f"{prose(rng, 5)} {' '.join(words[at : at + rng.randrange(1, 40)])}. {prose(rng, 5)}"))
    return items, docs


def brute_force(items: list, docs: list, size: int) -> dict[int, tuple]:
    windows = {}
    for i, text in items:
        words = PLAIN.findall(lower(text or ""))
        if words and i is not None:
            for at in range(max(1, len(words) - size + 1)):
                windows.setdefault(tuple(words[at : at + size]), set()).add(str(i))
    out = {}
    for i, text in docs:
        words, hit, found = PLAIN.findall(lower(text or "")), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if own := windows.get(tuple(words[at : at + n])):
                    found |= own
                    hit.update(range(at, at + n))
        out[i] = (len(words), len(hit), sorted(found))
    return out


def test_hits_equal_brute_force(spark):
    for seed in (1, 2):
        items, docs = items_and_docs(seed)
        table = spark.createDataFrame(items, "item_id long, text string")
        for block in (4_000_000, 500):
            found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_leaks(frame(spark, docs), table, block_bytes=block).collect()}
            assert found == brute_force(items, docs, 10)


def test_hit_words_are_cut_and_full_documents_dropped(spark):
    item = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    docs = frame(spark, [(1, f"Café one. {item}! Two \n three " + "four " * 20), (2, item), (3, "no leak"), (4, None), (None, item)])
    kept = remove_leaks(docs, spark.createDataFrame([(1, item.upper())], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {1: "Café one. ! Two \n three " + "four " * 20, 3: "no leak", 4: None, None: item}


def test_no_rows(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(frame(spark, []), items).count() == 0
    assert [tuple(r)[1:5] for r in find_leaks(frame(spark, [(1, "a b")]), items).collect()] == [(2, 0, 0, [])]
