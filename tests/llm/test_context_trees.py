from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.llm.context_trees import EDGE, hold, learn, rate
from orderflow.llm.queries import context_tree_scores
from orderflow.llm.word_counts import score

from .corpora import SPACED, corpus, frame, lower


class Tree:
    """Context-tree weighting as defined, node by node."""

    def __init__(self, texts: list[bytes], depth: int):
        self.depth, self.counts, self.known = depth, {}, {}
        for text in texts:
            for context, decision, bit in self.decisions(text):
                for length in range(depth + 1):
                    self.counts.setdefault((context[:length], decision), [0, 0])[bit] += 1
        self.children = {}
        for context, decision in self.counts:
            if context:
                self.children.setdefault((context[:-1], decision), []).append((context, decision))

    def decisions(self, text: bytes):
        data = bytes([EDGE] * self.depth) + text.lower() + bytes([EDGE])
        for at in range(self.depth, len(data)):
            context = data[at - self.depth : at][::-1]
            for t in range(8):
                yield context, (1 << t) | (data[at] >> (8 - t)), (data[at] >> (7 - t)) & 1

    def own(self, node) -> float:
        a, b = self.counts[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.log(math.pi) - math.lgamma(a + b + 1)

    def evidence(self, node) -> float:
        if len(node[0]) == self.depth:
            return self.own(node)
        if node not in self.known:
            self.known[node] = np.logaddexp(self.own(node), sum(map(self.evidence, self.children[node]))) - math.log(2)
        return self.known[node]

    def chance(self, context: bytes, decision: int) -> float:
        node = (context[:0], decision)
        if node not in self.counts:
            return 0.5
        known, rest = 0.0, 1.0
        for length in range(self.depth + 1):
            node = (context[:length], decision)
            a, b = self.counts[node]
            estimate = (b + 0.5) / (a + b + 1)
            if length == self.depth or (context[: length + 1], decision) not in self.counts:
                return known + rest * estimate
            below = sum(map(self.evidence, self.children[node]))
            stop = 1 / (1 + math.exp(min(700, below - self.own(node))))
            known, rest = known + rest * stop * estimate, rest * (1 - stop)

    def log10(self, text: bytes) -> float:
        return sum(math.log10(p if bit else 1 - p) for c, d, bit in self.decisions(text) for p in [self.chance(c, d)])


def test_scores_equal_the_definition(spark):
    texts = [b"abracadabra", b"Abra, abra", "né né".encode(), None, b"", b"barbara " * 5]
    others = [b"abra", b"cab zebra", "é".encode(), b""]
    rows = [(i, i >= len(texts), t) for i, t in enumerate(texts + others)]
    docs = spark.createDataFrame(rows, "doc_id long, held_out boolean, text binary")
    chances, tree = learn(docs, depth=3), Tree([t or b"" for t in texts], 3)
    model = hold(chances, depth=3)
    joined = {r.doc_id: r.score for r in rate(docs, chances, depth=3, size=20).collect()}
    assert hold(chances, depth=3, most=5) is None
    for i, _, text in rows:
        assert model.value.log10(text) == pytest.approx(tree.log10(text or b""), rel=1e-6)
        assert joined[i] == pytest.approx(tree.log10(text or b""), rel=1e-6)


def test_no_context_is_lost_in_varied_texts(spark):
    rng = np.random.default_rng(1)
    texts = [bytes(rng.integers(0x61, 0x7B, 1000, dtype=np.uint8)) for _ in range(8)]
    docs = spark.createDataFrame([(i, False, t) for i, t in enumerate(texts)], "doc_id long, held_out boolean, text binary")
    model, tree = hold(learn(docs)), Tree(texts, 5)
    assert model.value.log10(texts[0]) == pytest.approx(tree.log10(texts[0]), rel=1e-6)


def test_word_scores_equal_brute_force(spark):
    rows = corpus(1)
    docs = frame(spark, rows).select("doc_id", (F.col("doc_id") % 3 == 0).alias("held_out"), F.col("text").cast("binary").alias("text"))
    words = {i: [*SPACED.findall(lower(text or "")), None] for i, text in rows}
    counts = Counter(w for i, own in words.items() if i % 3 for w in own)
    bottom = counts.total() + len(counts) + 1
    for most in (1 << 20, 5, 0):
        for r in score(docs, docs.where("not held_out").select("text"), lambda text: -1.0, most).collect():
            own = words[r.doc_id]
            assert (r.n_tokens, r.n_known, r.train_tokens, r.score) == (len(own), sum(counts[w] > 0 for w in own), counts.total(), -1.0)
            assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / bottom) for w in own))


def test_contexts_beat_words_on_unseen_documents(spark, sf_mid):
    held = context_tree_scores(spark, sf_mid).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[1] * 1.1 < held[0] < 0


def test_no_rows(spark):
    docs = frame(spark, []).select("doc_id", F.lit(False).alias("held_out"), F.col("text").cast("binary").alias("text"))
    assert learn(docs).count() == 0
    unseen = spark.createDataFrame([(1, True, b"a")], docs.schema)
    assert hold(learn(unseen)).value.log10(b"a") == pytest.approx(16 * math.log10(0.5))
    assert score(docs, docs.select("text"), len).count() == 0
