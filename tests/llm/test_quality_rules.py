from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from orderflow.llm.quality_rules import judge
from orderflow.session import read_table

from .corpora import SPACED, corpus, frame


def counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = SPACED.findall(text)
    lines = [line for line in text.split("\n") if SPACED.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_brute_force(spark):
    rows = [*corpus(1), (-1, "a|b #c\nx\nx\n \n \nx\n"), (-2, "é ü ñ é ü ñ 漢字"), (None, "a")]
    found = {r[0]: tuple(r)[1:6] for r in judge(frame(spark, rows)).collect()}
    assert found == {i: counts(text) for i, text in rows}


def test_verdicts_agree_with_labels(spark, sf_mid):
    judged = judge(read_table(spark, sf_mid, "documents")).where("not base_failed").select("doc_id", "kept")
    labels = read_table(spark, sf_mid, "labels").select("doc_id", F.col("quality").alias("good"))
    table = Counter((r.good, r.kept) for r in judged.join(labels, "doc_id").collect())
    assert table[1, True] > 0.98 * (table[1, True] + table[1, False])
    assert table[0, False] > 0.8 * (table[0, False] + table[0, True])


def test_no_rows(spark):
    assert judge(frame(spark, [])).count() == 0
