"""Lengths of texts in tokens of a byte-level BPE vocabulary.

Texts are split into pre-tokens, of which most have been met before and are looked up. The new ones of a batch are merged
together as ragged arrays of symbols: each round applies to every pre-token its pair of lowest rank, wherever it stands.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import kept_by_worker

#: How byte-level BPE splits texts into pre-tokens.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Places that no pre-token spans: white space after another character.
_GAP = regex.compile(r"(?<=\S)(?=\s)")

#: Characters of text that are handled together, new pre-tokens that are remembered, and characters of one of them.
BATCH, REMEMBERED, LONGEST = 2_000_000, 400_000, 100

_NONE = np.iinfo(np.int32).max


class PairMerger:
    """Applies a vocabulary's merges to many byte strings at once."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in set(shown)]
        names = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.of_byte = np.array([vocabulary[names[b]] for b in range(256)], dtype=np.int64)
        self.size = max(vocabulary.values()) + 1
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], dtype=np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self.ranks = np.argsort(pairs).astype(np.int32)
        self.pairs = pairs[self.ranks]
        self.of_bytes = self.rank(np.repeat(self.of_byte, 256), np.tile(self.of_byte, 256))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or the greatest number if they don't merge."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right >= 0), self.ranks[at], _NONE)

    def count(self, strings: list[bytes]) -> np.ndarray:
        """How many symbols are left of each string, none of which is empty, once all its merges are applied."""
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        counts, own = sizes.copy(), np.arange(len(strings))
        data = np.frombuffer(b"".join(strings), np.uint8).astype(np.int64)
        symbols, ranks = self.of_byte[data], np.append(self.of_bytes[data[:-1] * 256 + data[1:]], np.int32(_NONE))
        while len(own):
            # Each symbol knows its neighbours; the one past the end, -1, merges with nothing.
            n, starts = len(symbols), np.cumsum(sizes) - sizes
            after, before = np.arange(1, n + 2), np.arange(-1, n)
            after[starts + sizes - 1] = after[n] = before[starts] = n
            symbols = np.append(symbols, -1)
            ranks = np.append(ranks, np.int32(_NONE))
            ranks[starts + sizes - 1] = _NONE
            alive, left = np.ones(n, dtype=bool), n
            while 2 * left > n:
                lowest = np.minimum.reduceat(ranks[:-1], starts)
                at = np.flatnonzero((ranks[:-1] == np.repeat(lowest, sizes)) & (ranks[:-1] != _NONE))
                if not len(at):
                    return counts
                # In a run of equal symbols every other pair merges, from the left.
                place = np.arange(len(at))
                head = np.append(True, after[at[:-1]] != at[1:])
                at = at[(place - np.maximum.accumulate(np.where(head, place, 0))) % 2 == 0]
                gone = after[at]
                symbols[at], after[at] = self.merged[ranks[at]], after[gone]
                before[after[at]] = at
                alive[gone], ranks[gone] = False, _NONE
                for changed in (at, before[at]):
                    ranks[changed] = self.rank(symbols[changed], symbols[after[changed]])
                ranks[-1] = _NONE
                counts[own] -= np.bincount(np.searchsorted(starts, at, "right") - 1, minlength=len(own))
                busy = np.minimum.reduceat(ranks[:-1], starts) != _NONE
                left = np.add.reduceat(alive, starts, dtype=np.int64)[busy].sum()
            # Half of the symbols have merged or belong to finished strings: go on with the others.
            going = alive & np.repeat(busy, sizes)
            symbols, ranks = symbols[:-1][going], ranks[:-1][going]
            sizes, own = counts[own[busy]], own[busy]
        return counts


class TokenCounter(dict):
    """The number of tokens of each pre-token met so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
        odd = [t["content"] for t in added if t["single_word"] or t["lstrip"] or t["rstrip"]]
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        if model["type"] != "BPE" or model.get("ignore_merges") or spec["normalizer"] or odd or not plain:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merger = PairMerger(model["vocab"], merges)
        whole = sorted((t["content"] for t in added), key=len, reverse=True)
        self.whole = regex.compile("|".join(map(regex.escape, whole)) or r"(?!)")

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text; a special token's name in a text is that one token."""
        parts = [self.whole.split(text) for text in texts]
        found = [[PRE_TOKENS.findall(part) for part in of_text] for of_text in parts]
        new = list({word for of_text in found for words in of_text for word in words}.difference(self))
        self.update(zip(new, self.merger.count([word.encode() for word in new]).tolist() if new else ()))
        counts = [len(of_text) - 1 + sum(sum(map(self.__getitem__, words)) for words in of_text) for of_text in found]
        if len(self) > REMEMBERED:
            self.clear()
        for word in new:
            if len(word) > LONGEST:
                self.pop(word, None)
        return counts


def _slices(text: str) -> Iterator[str]:
    """The text in parts of a bounded size whose tokens are those of the text, where white space allows it."""
    at = 0
    while len(text) - at > BATCH and (gap := _GAP.search(text, at + BATCH)):
        yield text[at : gap.start()]
        at = gap.start()
    yield text[at:]


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Rows of doc_id, n_bytes (of the text in UTF-8) and n_tokens, without any begin or end token.

    `tokenizer` is the path of a byte-level BPE vocabulary as the tokenizers library saves it, present on all machines. A
    null text counts as empty and has no tokens; repeated rows are counted each. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept_by_worker(f"tokens of {tokenizer}", lambda: TokenCounter(tokenizer))
        for batch in batches:
            totals = np.zeros(len(batch), dtype=np.int64)
            held, rows, size = [], [], 0
            for row in range(len(batch)):
                for part in _slices(batch["text"][row].as_py()):
                    held.append(part)
                    rows.append(row)
                    size += len(part)
                    if size > BATCH:
                        np.add.at(totals, rows, counter.count(held))
                        held, rows, size = [], [], 0
            if held:
                np.add.at(totals, rows, counter.count(held))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(totals)], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
