from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from orderflow.llm.conversation_trie import build_trie, fingerprint_ends

TURNS = "conv_id long, turn long, role string, text string, depth int, key string"


def talks(deep: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations with shared openings, some of them prefixes or copies of others."""
    rng = random.Random(deep)
    made: list[list[tuple[str, str]]] = [[]]
    for _ in range(60):
        start = rng.choice(made)
        start = start[: rng.randrange(len(start) + 1)]
        made.append(start + [(rng.choice(("user", "assistant", "")), rng.choice(("", "é", "so", "x" * 9))) for _ in range(rng.randrange(deep))])
    return dict(zip(rng.sample(range(-50, 400_000), len(made)), made))


def brute(conversations):
    """Rows by conv_id and depth, and the conversations that end there, from the definition."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = {}
    for node, own in members.items():
        below = [x for x in members if x[: len(node)] == node]
        parents = {x[:-1] for x in members if x}
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = sum(x not in parents for x in below)
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out[min(own), len(node)] = (parent, len(own), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize(("deep", "band", "run"), [(4, 16, 4096), (9, 2, 4), (30, 3, 6)])
def test_nodes_are_those_of_the_definition(spark, deep, band, run):
    conversations = talks(deep)
    rows = [(c, 3 * i if i else None, role or None, text or None, 7, "k") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    names = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", 0, "")], TURNS).repartition(3)
    nodes, ends = build_trie(turns, names, band, run)
    digests = {tuple(r.key): r.ends_sha256 for r in fingerprint_ends(ends, 1000).collect()}
    found = {}
    for r in nodes.collect():
        digest = digests.get(tuple(r.key), hashlib.sha256().hexdigest())
        found[r.conv_id, r.depth] = (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, digest)
    assert found == brute(conversations)


def test_repeated_rows_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", 0, ""), (1, 0, "user", "a", 0, ""), (2, None, "user", "a", 0, "")], TURNS)
    nodes, _ = build_trie(turns)
    assert sorted((r.depth, r.n_convs, r.n_leaves, r.saved_tokens) for r in nodes.collect()) == [(0, 2, 1, 1), (1, 2, 1, 1), (2, 1, 1, 0)]
    nodes, ends = build_trie(turns.limit(0))
    assert nodes.count() == fingerprint_ends(ends).count() == 0
