"""Quality filtering by rules that vote, weighted by accuracies that are learned without labels.

Each rule says that a text is good, that it is bad, or nothing. Expectation-maximisation over all documents' votes estimates
how often good and bad texts get each vote, and with these the probability that a text is good. So one weak hint doesn't
remove a document, as it would if all rules had to pass, while hints that tend to come together do.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .batches import map_rows, texts
from .words import SPACED, covered, spans, to_bytes, window_hashes, word_hashes

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, dtype=bool)
UPPER[0x41:0x5B] = True
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xF5)]] = True
MARKS = np.zeros(256, dtype=bool)
MARKS[list(b"#*$%&|<>!?=_~^\\{}[]+@/")] = True

#: Each rule: its measure, up to where it votes good, and from where it votes bad; it abstains between.
RULES = {
    "symbols for each word": (0.02, 0.1),
    "share of characters that are marks": (0.01, 0.05),
    "share of letters that are capitals": (0.15, 0.4),
    "share of lines seen before": (0.05, 0.3),
    "share of words in repeated runs": (0.1, 0.4),
    "share of words used before": (0.75, 0.9),
    "share of words equal to the last one": (0.02, 0.1),
    "distance of the mean word length from 6": (2.5, 6.0),
}


def measures(text: bytes | None) -> tuple[int, int, int, int, int, list[int]]:
    """Counts of a text (words, their characters, symbols, repeated lines, words in repeated runs of three) and the
    rules' votes: 1 for good, -1 for bad, 0 for none."""
    data = to_bytes(text)
    starts, ends = spans(data)
    words = word_hashes(data, starts, ends)
    n = len(words)
    chars = int(np.count_nonzero(SPACED[data] & ((data & 0xC0) != 0x80)))
    symbols = int(np.count_nonzero(SYMBOLS[data]))
    lines = Counter(line for line in (text or b"").split(b"\n") if line.strip())
    repeated_lines = lines.total() - len(lines)
    _, which, times = np.unique(window_hashes(words, 3), return_inverse=True, return_counts=True)
    repeated_words = int(covered(np.flatnonzero(times[which] > 1), 3, n).sum())
    shares = (
        symbols / max(n, 1),
        np.count_nonzero(MARKS[data]) / max(chars, 1),
        np.count_nonzero(UPPER[data]) / max(np.count_nonzero(LETTERS[data]), 1),
        repeated_lines / max(lines.total(), 1),
        repeated_words / max(n, 1),
        1 - len(np.unique(words)) / max(n, 1),
        np.count_nonzero(words[1:] == words[:-1]) / max(n, 1),
        abs(chars / n - 6) if n else 6,
    )
    votes = [1 if share <= good else -1 if share >= bad else 0 for share, (good, bad) in zip(shares, RULES.values())]
    return n, chars, symbols, repeated_lines, repeated_words, votes


def learn(votes: np.ndarray, weights: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that texts with each row of votes are good.

    `weights` says how many documents cast each row. The start takes texts without a vote for bad as good.
    """
    casts = np.stack([votes == v for v in (-1, 0, 1)]).astype(float)
    good = np.where((votes < 0).any(axis=1), 0.1, 0.95)
    for _ in range(rounds):
        odds = 0.0
        for share, sign in ((good, 1), (1 - good, -1)):
            mass = share * weights
            rates = np.einsum("vpr,p->vr", casts, mass) + 1
            rates /= rates.sum(axis=0)
            odds = odds + sign * (np.log(mass.sum() + 1) + np.einsum("vpr,vr->p", casts, np.log(rates)))
        now = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(now - good).max() < 1e-6:
            break
        good = now
    return good


def judge(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Each document's counts, votes, probability of being good, and whether it is kept.

    A text of fewer than 50 words, or with more than half of its words in runs of three that it repeats, has failed and is
    not kept; others are kept if the probability is at least `least`. Null counts as empty. Returns one row per row of
    `docs`: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, votes, quality, base_failed, kept.
    """
    shared_dir(docs.sparkSession)
    names = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

    def measure(doc_id: int, text: bytes | None):
        yield doc_id, *measures(text)

    judged = map_rows(texts(docs), measure, f"doc_id long, {names}, votes array<int>").checkpoint()
    # There are at most three votes to the power of the number of rules, however many documents.
    patterns = judged.groupBy("votes").count().orderBy("votes").collect()
    good = learn(np.array([r[0] for r in patterns]), np.array([float(r[1]) for r in patterns])) if patterns else []
    table = judged.sparkSession.createDataFrame([(r[0], float(q)) for r, q in zip(patterns, good)], "votes array<int>, quality double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    out = judged.join(F.broadcast(table), "votes").withColumn("base_failed", failed)
    columns = [c.split()[0] for c in names.split(", ")]
    return out.select("doc_id", *columns, "votes", "quality", "base_failed", (~failed & (F.col("quality") >= least)).alias("kept"))
