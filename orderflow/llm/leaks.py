"""Removal of benchmark passages from training documents, found with a suffix automaton of the test items.

The automaton accepts every run of words of every item. Streaming a document's words through it gives, at each word, the
longest run ending there that also stands in an item.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import map_rows
from .words import LOWER, PLAIN, spans, to_bytes

WINDOW = 10
#: Bytes of items in one automaton; more items are matched in further passes of the same kind.
BLOCK_BYTES = 4_000_000

_TO_WORDS = bytes(int(LOWER[b]) if PLAIN[LOWER[b]] else 0x20 for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Words of lower-case letters, digits and non-ASCII characters."""
    return (text or b"").translate(_TO_WORDS).split()


class ItemAutomaton:
    """A suffix automaton over the words of several items, with the items in which each state's runs stand."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.items = [-1], [0], [set()]
        self.whole: dict[int, dict[int, set[str]]] = {}  # items shorter than a window, by state and length
        for item, words in items:
            self._add(words)
        for item, words in items:
            state = 0
            for word in words:
                up = state = self.next[state][word]
                while up > 0 and item not in self.items[up]:
                    self.items[up].add(item)
                    up = self.link[up]
            if 0 < len(words) < window:
                self.whole.setdefault(state, {}).setdefault(len(words), set()).add(item)
        self.short = [False] * len(self.next)  # whether a whole short item may end where this state does
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.short[state] = state in self.whole or self.short[self.link[state]]

    def _state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.items.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly the runs of `state` followed by `word`, parted from longer ones if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)
            last = new

    def match(self, words: list[bytes], hit: np.ndarray, found: set[str]) -> int:
        """Marks the words inside occurrences of windows, adds the windows' items, and returns the longest match."""
        state = length = longest = 0
        following, link, lengths, short, window = self.next, self.link, self.length, self.short, self.window
        for at, word in enumerate(words):
            while state and word not in following[state]:
                state = link[state]
                length = lengths[state]
            state = following[state].get(word, 0)
            if not state:
                length = 0
                continue
            length += 1
            longest = max(longest, length)
            if length >= window or short[state]:
                self._windows_at(state, length, at + 1, hit, found)
        return longest

    def _windows_at(self, state: int, length: int, end: int, hit: np.ndarray, found: set[str]) -> None:
        while state > 0:
            if length >= self.window > self.length[self.link[state]]:
                hit[end - self.window : end] = True
                found |= self.items[state]
            for size, items in self.whole.get(state, {}).items():
                if size <= length:
                    hit[end - size : end] = True
                    found |= items
            state = self.link[state]
            length = self.length[state]


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The words of each document that stand in a window of an item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z as a-z. A window is `window` consecutive words of
    an item; a shorter item is one window, and one without words, without text or without item_id has none. Returns one row
    per row of `docs`: doc_id, n_words, n_hit, longest (the longest run of words shared with an item), items (ids of the
    items whose windows occur, as strings, sorted) and spans (start and end bytes of the runs of hit words).
    """
    spark = docs.sparkSession
    known = items.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")).dropna()
    blocks = -(-(known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) or 1
    out = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.lit(None).cast("binary").alias("hit"), F.lit(None).cast("array<string>").alias("items"), F.lit(0).cast("long").alias("longest"))
    for block in range(blocks):
        own = known.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        automaton = spark.sparkContext.broadcast(ItemAutomaton([(item, plain_words(bytes(text))) for item, text in own], window))

        def scan(doc_id, text, hit, found, longest, automaton=automaton, last=block == blocks - 1):
            words = plain_words(text)
            hit = np.frombuffer(hit, dtype=bool).copy() if hit else np.zeros(len(words), dtype=bool)
            found = set(found or ())
            longest = max(longest, automaton.value.match(words, hit, found))
            if not last:
                yield doc_id, text, hit.tobytes(), sorted(found), longest
                return
            places = []
            if hit.any():
                starts, ends = spans(LOWER[to_bytes(text)], PLAIN)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
                places = [{"start": int(starts[a]), "end": int(ends[b - 1])} for a, b in zip(edges[::2], edges[1::2])]
            yield doc_id, len(words), int(hit.sum()), longest, sorted(found), places

        carried = "doc_id long, text binary, hit binary, items array<string>, longest long"
        final = "doc_id long, n_words long, n_hit long, longest long, items array<string>, spans array<struct<start:int,end:int>>"
        out = map_rows(out, scan, final if block == blocks - 1 else carried)
    return out


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, most_covered: float = 0.5) -> DataFrame:
    """`docs`, all columns kept, with the hit words cut out of their texts; documents of which more than `most_covered`
    is hit are dropped whole. Rows without a doc_id stay as they are."""
    found = find_leaks(docs.where("doc_id is not null"), items, window).where("n_hit > 0")
    found = found.groupBy("doc_id").agg(F.max(F.col("n_hit") / F.col("n_words")).alias("_covered"), F.first("spans").alias("_spans"))
    joined = docs.join(found, "doc_id", "left").where(F.coalesce("_covered", F.lit(0.0)) <= most_covered)
    data = F.col("text").cast("binary")
    ends = F.concat(F.array(F.lit(0)), F.col("_spans.end"))
    starts = F.concat(F.col("_spans.start"), F.array(F.octet_length(data)))
    kept = F.transform(F.arrays_zip(ends.alias("end"), starts.alias("start")), lambda p: F.substring(data, p["end"] + 1, p["start"] - p["end"]).cast("string"))
    return joined.withColumn("text", F.when(F.col("_covered").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))).select(docs.columns)
