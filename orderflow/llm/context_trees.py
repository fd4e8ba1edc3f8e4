"""Context-tree weighting: the probability of texts under byte contexts of all lengths, mixed by how well they predict.

Each byte is eight binary decisions. For every context of up to `depth` preceding bytes and every decision within a byte, a
Krichevsky-Trofimov estimator has counted zeros and ones. Bottom-up, a node's evidence is the mean of its own estimator's
and of its longer contexts' together; this gives, at each node, the weight of stopping there. The probability of a decision
is the mix of the estimates along its context with these weights.

Nodes are worked out in groups that share the two nearest bytes; contexts of one byte and none are few and are finished on
the driver. Each group gives the probability of every byte that follows a context anywhere in the texts, also in those that
are not learned from. This table is sent to all tasks if it is small, and otherwise joined with groups of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .batches import values
from .words import LOWER, distinct, to_bytes

DEPTH = 5
#: A table of at most so many bytes after contexts is sent to all tasks.
HELD = 1 << 22
#: Larger tables are joined with groups of texts of about so many bytes.
GROUP_BYTES = 16_000_000
#: Contexts that a task holds before it passes on their counts.
FLUSH = 3_000_000
#: Ends each text and fills the contexts before its start; it never occurs in UTF-8.
EDGE = 0xFF
_U8, _U16 = np.uint64(8), np.uint64(16)
_BYTE = np.uint64(0xFF)


def contexts(text: bytes | None, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The text's bytes in lower case with its end, and before each the `depth` preceding ones, the nearest highest."""
    data = np.concatenate([np.full(depth, EDGE, dtype=np.uint8), LOWER[to_bytes(text)], np.full(1, EDGE, dtype=np.uint8)]).astype(np.uint64)
    before, n = np.zeros(len(data) - depth, dtype=np.uint64), len(data) - depth
    for back in range(1, depth + 1):
        before = (before << _U8) | data[depth - back : depth - back + n]
    return data[depth:], before


def _log_gamma_half(n: np.ndarray) -> np.ndarray:
    """log(gamma(n + 1/2)) by Stirling's series, shifted so that it holds from n = 0."""
    x = n + 8.5
    series = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3)
    return series - sum(np.log(n + 0.5 + i) for i in range(8))


def _log_evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return _log_gamma_half(zeros) + _log_gamma_half(ones) - np.log(np.pi) - _log_gamma_half(zeros + ones + 0.5)


class Level:
    """The nodes of one context length, sorted by context and decision, and their mean evidence."""

    def __init__(self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None):
        order = np.argsort(nodes, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(nodes[order]) != 0])) if len(nodes) else np.zeros(0, dtype=np.int64)
        total = (lambda x: np.add.reduceat(x[order], first)) if len(nodes) else (lambda x: x)
        self.nodes, self.zeros, self.ones = nodes[order][first], total(zeros), total(ones)
        self.chance = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        self.evidence = _log_evidence(self.zeros, self.ones)
        self.stop = np.ones(len(self.nodes))
        if longer is not None:
            below = total(longer)
            self.stop = 1 / (1 + np.exp(np.clip(below - self.evidence, -700, 700)))
            self.evidence = np.logaddexp(self.evidence, below) - np.log(2)

    def shorter(self) -> Level:
        return Level(((self.nodes >> _U16) << _U8) | (self.nodes & _BYTE), self.zeros, self.ones, self.evidence)

    def mix(self, known: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """From the mix of shorter contexts and the weight it leaves: the chance of a one if this context is the longest
        seen, and the mix and the weight left to longer ones."""
        return known + rest * self.chance, known + rest * self.stop * self.chance, rest * (1 - self.stop)


def _levels(grams: np.ndarray, counts: np.ndarray, depth: int) -> list[Level]:
    """The nodes of contexts of `depth` bytes down to two, from the counts of contexts with the byte that follows."""
    context, byte = (grams >> _U8) << _U8, grams & _BYTE
    nodes, ones = [], []
    for t in range(8):
        nodes.append(context | np.uint64(1 << t) | (byte >> np.uint64(8 - t)))
        ones.append(np.where((byte >> np.uint64(7 - t)) & np.uint64(1), counts, 0))
    ones = np.concatenate(ones).astype(float)
    out = [Level(np.concatenate(nodes), np.tile(counts, 8) - ones, ones, None)]
    while len(out) < depth - 1:
        out.append(out[-1].shorter())
    return out


class Chances:
    """The log10 probabilities of bytes after their contexts, for different `grams` (a context with the byte that follows).

    A gram is found by its hash. Those that lose their place to another are kept in order beside the table.
    """

    def __init__(self, grams: np.ndarray, chances: np.ndarray, depth: int):
        self.grams, self.chances, self.depth = grams, chances, depth
        self.table: tuple[np.ndarray, ...] | None = None

    def _places(self, grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(63 - len(self.grams).bit_length())

    def _build(self) -> tuple[np.ndarray, ...]:
        size = 2 << len(self.grams).bit_length()
        keys, known = np.full(size, 2**64 - 1, dtype=np.uint64), np.zeros(size, dtype=np.float32)
        places = self._places(self.grams)
        keys[places] = self.grams
        placed = keys[places] == self.grams
        known[places[placed]] = self.chances[placed]
        others = np.flatnonzero(~placed)
        others = others[np.argsort(self.grams[others])]
        return keys, known, self.grams[others], self.chances[others]

    def log10(self, text: bytes | None) -> float:
        """The log10 probability of the text in lower case, with its end. All its grams must be in the table."""
        if self.table is None:
            self.table = self._build()
        keys, known, others, chances = self.table
        grams = _grams(text, self.depth)
        places = self._places(grams)
        found = known[places]
        left = np.flatnonzero(keys[places] != grams)
        if len(left):
            found[left] = chances[np.searchsorted(others, grams[left])]
        return float(found.sum(dtype=np.float64))


def _grams(text: bytes | None, depth: int) -> np.ndarray:
    byte, before = contexts(text, depth)
    return (before << _U8) | byte


def learn(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """The log10 probability of each byte after each context that occurs in `docs` (held_out, text as binary), learned from
    the rows that are not held out: gram, chance."""
    spark = docs.sparkSession
    shared_dir(spark)
    groups = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, n = {True: [], False: []}, 0
            for i, (held_out, text) in enumerate(zip(values(batch.column(0)), values(batch.column(1)))):
                held[held_out].append(_grams(text, depth))
                n += len(held[held_out][-1])
                if n > FLUSH or i == len(batch) - 1:
                    for unseen, found in held.items():
                        if found:
                            keys = np.concatenate(found)
                            keys.sort()
                            edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
                            yield pa.RecordBatch.from_pydict({"gram": keys[edges[:-1]].view(np.int64), "n": np.diff(edges) * (not unseen)})
                    held, n = {True: [], False: []}, 0

    grams = docs.select("held_out", "text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    near = F.pmod(F.xxhash64(F.shiftrightunsigned("gram", 8 * (depth - 1))), F.lit(groups)).alias("near")
    grams = grams.select("gram", "n", near).checkpoint()

    def levels(table: pa.Table) -> list[Level]:
        counts = table["n"].to_numpy()
        return _levels(table["gram"].to_numpy().view(np.uint64)[counts > 0], counts[counts > 0].astype(float), depth)

    def weigh(table: pa.Table) -> pa.Table:
        two = levels(table)[-1]
        node = ((two.nodes >> _U16) << _U8) | (two.nodes & _BYTE)
        return pa.table({"node": node.view(np.int64), "zeros": two.zeros, "ones": two.ones, "evidence": two.evidence})

    sums = grams.groupBy("near").applyInArrow(weigh, "node long, zeros double, ones double, evidence double").groupBy("node")
    rows = sums.agg(F.sum("zeros"), F.sum("ones"), F.sum("evidence")).collect()  # at most 256 contexts of 255 decisions
    columns = np.array([tuple(r) for r in rows], dtype=float).reshape(-1, 4).T
    one = Level(columns[0].astype(np.uint64), *columns[1:])
    none = one.shorter()
    root_chance, known, rest = none.mix(np.zeros(len(none.nodes)), np.ones(len(none.nodes)))
    at = np.searchsorted(none.nodes, one.nodes & _BYTE)
    one_chance, known, rest = one.mix(known[at], rest[at])
    nearest = spark.sparkContext.broadcast((none.nodes, root_chance, one.nodes, one_chance, known, rest))

    def spread(table: pa.Table) -> pa.Table:
        root, root_chance, above, one_chance, known, rest = nearest.value
        seen = [(root, root_chance), (above, one_chance)]
        for level in reversed(levels(table)):
            at = np.searchsorted(above, ((level.nodes >> _U16) << _U8) | (level.nodes & _BYTE))
            chance, known, rest = level.mix(known[at], rest[at])
            above = level.nodes
            seen.append((above, chance))
        grams = table["gram"].to_numpy().view(np.uint64)
        byte, before, total = grams & _BYTE, grams >> _U8, np.zeros(len(grams))
        for t in range(8):
            decision, one = np.uint64(1 << t) | (byte >> np.uint64(8 - t)), (byte >> np.uint64(7 - t)) & np.uint64(1) == 1
            chance = np.full(len(grams), 0.5)
            for length, (nodes, chances) in enumerate(seen):
                if len(nodes):  # the longest context seen decides
                    node = _at_length(before, length, depth) | decision
                    at = np.minimum(np.searchsorted(nodes, node), len(nodes) - 1)
                    chance = np.where(nodes[at] == node, chances[at], chance)
            total += np.log10(np.where(one, chance, 1 - chance))
        return pa.table({"gram": table["gram"], "chance": pa.array(total.astype(np.float32))})

    return grams.groupBy("near").applyInArrow(spread, "gram long, chance float").checkpoint()


def _at_length(before: np.ndarray, length: int, depth: int) -> np.ndarray:
    """The nodes' part for the `length` nearest bytes of each context."""
    return (before >> np.uint64(8 * (depth - length))) << _U8


def _chances(table: pa.Table, depth: int) -> Chances:
    return Chances(table["gram"].to_numpy().view(np.uint64), table["chance"].to_numpy(), depth)


def hold(chances: DataFrame, depth: int = DEPTH, most: int = HELD) -> Broadcast | None:
    """What `learn` returned as a broadcast `Chances`, or None if it has more than `most` rows."""
    if chances.count() > most:
        return None
    return chances.sparkSession.sparkContext.broadcast(_chances(chances.toArrow(), depth))


def rate(docs: DataFrame, chances: DataFrame, depth: int = DEPTH, size: int = GROUP_BYTES) -> DataFrame:
    """`docs` (doc_id, held_out, text as binary) with each text's log10 probability as score, for tables of any size.

    Texts are handled in groups of about `size` bytes, each with the part of the table that it needs.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(total // size + 1, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    docs = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("part"), "doc_id", "held_out", "text")

    def needed(table: pa.Table) -> pa.Table:
        grams = distinct(np.concatenate([_grams(text, depth) for text in values(table["text"])]))
        return pa.table({"part": pa.array(np.full(len(grams), table["part"][0].as_py())), "gram": grams.view(np.int64)})

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        own = _chances(known, depth)
        scores = pa.array([own.log10(text) for text in values(texts["text"])], pa.float64())
        return texts.select(["doc_id", "held_out", "text"]).append_column("score", scores)

    parts = docs.groupBy("part").applyInArrow(needed, "part long, gram long").join(chances, "gram").select("part", "gram", "chance")
    return docs.groupBy("part").cogroup(parts.groupBy("part")).applyInArrow(score, "doc_id long, held_out boolean, text binary, score double")
