"""Removal of byte strings that occur in an earlier document.

Every string of `size` bytes is filed under its anchor, the part of it with the smallest hash; equal strings have equal
anchors. Anchors that occur once, by a count-min prefilter, are passed over. Runs of the others are collapsed where they are
equal, then cut at changes of the anchor. The pieces with one anchor are few and short, and hold all strings that could be
equal; suffix orders of shards of them are merged to find those that are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir, write_table
from .batches import free_shuffles, map_rows
from .repeats import FILTER_BITS, repeat_filter
from .substrings import runs_of
from .suffix_merge import repeated_intervals
from .words import covered, mixed, substring_hashes, to_bytes

BYTES = 50
#: Pieces of about so many bytes have their suffixes merged at a time, those with one anchor together.
MERGED_BYTES = 1 << 16


def anchors(text: bytes | None, size: int) -> np.ndarray:
    """For each string of `size` bytes of the text, the smallest hash of its parts of half that length."""
    part = max(1, size // 2)
    least = substring_hashes(to_bytes(text), part)
    wanted, width = size - part + 1, 1
    while 2 * width <= wanted:
        least = np.minimum(least[: max(0, len(least) - width)], least[width:])
        width *= 2
    rest = wanted - width
    return np.minimum(least[: max(0, len(least) - rest)], least[rest:])


def _earlier_strings(table: pa.Table, size: int) -> pa.Table:
    """Runs of strings that an earlier document has too, from pieces with their documents and anchors."""
    found: dict[bytes, int] = {}
    which = np.array([found.setdefault(x.as_py(), len(found)) for x in table["piece"]], dtype=np.int64)
    doc, start, anchor = (table[c].to_numpy() for c in ("doc_id", "start", "anchor"))
    pieces = list(found)
    first = np.full(len(pieces), np.iinfo(np.int64).max)
    np.minimum.at(first, which, doc)
    strings = np.array([len(x) - size + 1 for x in pieces])
    later = np.flatnonzero(doc > first[which])
    rows, starts, counts = [later], [start[later]], [strings[which[later]]]

    # Strings of a piece's first document can only be repeats of other pieces with the same anchor.
    own = np.empty(len(pieces), dtype=np.int64)
    own[which] = anchor
    _, group, times = np.unique(own, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times[group] > 1)
    shared = shared[np.argsort(group[shared], kind="stable")]
    before = np.cumsum(strings[shared] + size - 1)
    _, edges = np.unique(group[shared], return_index=True)
    blocks = np.unique(before[edges] // MERGED_BYTES, return_index=True)[1]
    flags: dict[int, np.ndarray] = {}
    for some in np.split(shared, edges[blocks[1:]]) if len(shared) else []:
        piece, offset, begins = repeated_intervals([pieces[i] for i in some], size)
        piece = some[piece]
        earliest = np.repeat(np.minimum.reduceat(first[piece], begins), np.diff(np.append(begins, len(piece))))
        gone = first[piece] > earliest
        for i, at in zip(piece[gone].tolist(), offset[gone].tolist()):
            flags.setdefault(i, np.zeros(strings[i], dtype=bool))[at] = True
    if flags:
        for row in np.flatnonzero((doc == first[which]) & np.isin(which, list(flags))).tolist():
            runs = np.array(runs_of(flags[which[row]]))
            rows.append(np.full(len(runs), row))
            starts.append(start[row] + runs[:, 0])
            counts.append(runs[:, 1] - runs[:, 0])
    rows = np.concatenate(rows)
    return pa.table({
        "doc_id": doc[rows], "text_key": table["text_key"].to_numpy()[rows],
        "start": np.concatenate(starts).astype(np.int32), "strings": np.concatenate(counts).astype(np.int32),
    })


def repeated_bytes(docs: DataFrame, size: int = BYTES, filter_bits: int = FILTER_BITS) -> DataFrame:
    """For each text with strings to remove: doc_id, text_key (a hash of the text), and runs (start and number of strings
    that an earlier document has too). `docs` holds doc_id, text_key and text as binary."""

    def changes_of(own: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.diff(own, prepend=~own[:1]))

    def keys_of(text: bytes | None) -> np.ndarray:
        own = anchors(text, size)
        return mixed(own[changes_of(own)])  # the filter needs evenly spread keys, which smallest hashes aren't

    repeated = repeat_filter(docs.select("text"), keys_of, filter_bits)
    free_shuffles(docs.sparkSession)

    sent: set[bytes] = set()  # by the task that runs this: a run's bytes need not be sent again

    def candidates(doc_id: int, text_key: int, text: bytes | None):
        own = anchors(text, size)
        changes = changes_of(own)
        flags = np.repeat(repeated.value(mixed(own[changes])), np.diff(np.append(changes, len(own))))
        for start, end in runs_of(flags):
            run = text[start : end + size - 1]
            digest = xxhash.xxh3_128_digest(run)
            yield digest, doc_id, text_key, start, end - start, None if digest in sent else run
            sent.add(digest)

    columns = "run binary, doc_id long, text_key long, start int, strings int, bytes binary"
    # Written, as it is read twice and finding the runs costs more than reading them.
    runs = write_table(map_rows(docs.where("doc_id is not null"), candidates, columns), run_dir(docs.sparkSession, "byte-runs"))
    firsts = runs.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.first("bytes", ignorenulls=True).alias("bytes"))
    # Bytes stay with a run's first document only; written, so that those shuffled to find it can go before pieces are shuffled.
    own_bytes = F.when(F.col("doc_id") == F.col("first_id"), F.col("bytes")).alias("bytes")
    joined = runs.drop("bytes").join(firsts, "run").select("doc_id", "text_key", "start", "strings", own_bytes)
    joined = write_table(joined, run_dir(docs.sparkSession, "first-runs"))
    free_shuffles(docs.sparkSession)
    whole = joined.where("bytes is null").select("doc_id", "text_key", "start", "strings")

    def pieces(doc_id: int, text_key: int, start: int, run: bytes):
        own = anchors(run, size)
        edges = np.append(changes_of(own), len(own)).tolist()
        for a, b in zip(edges, edges[1:]):
            yield doc_id, text_key, start + a, int(own[a].view(np.int64)), run[a : b + size - 1]

    groups = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = map_rows(joined.where("bytes is not null").select("doc_id", "text_key", "start", "bytes"), pieces, "doc_id long, text_key long, start int, anchor long, piece binary")
    earlier = parts.groupBy(F.pmod("anchor", F.lit(groups)).alias("group")).applyInArrow(lambda table: _earlier_strings(table, size), "doc_id long, text_key long, start int, strings int")
    found = whole.union(earlier).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))
    # Written, so that the bytes shuffled to find them can go before the texts are shuffled.
    found = write_table(found, run_dir(docs.sparkSession, "repeated-bytes"))
    free_shuffles(docs.sparkSession)
    return found


def remove_repeated_bytes(docs: DataFrame, size: int = BYTES, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Each document without the bytes covered by a string of `size` bytes that also starts in an earlier document.

    Texts are their UTF-8 bytes, null ones empty; "earlier" means a smaller doc_id, and strings are judged on the input.
    Returns one row per row of `docs`: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the bytes left,
    which may start or end inside a character). Rows without a doc_id lose nothing and remove nothing, and rows that share
    one don't remove each other's bytes.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.alias("text"))
    removed = repeated_bytes(docs, size, filter_bits)

    def cut(doc_id: int, text: bytes, runs: list | None):
        if not runs:
            yield doc_id, len(text), 0, 0, text
            return
        starts, strings = (np.array([r[c] for r in runs]) for c in ("start", "strings"))
        first = np.repeat(starts - np.cumsum(strings) + strings, strings) + np.arange(int(strings.sum()))
        lost = covered(first, size, len(text))
        yield doc_id, len(text), int(lost.sum()), len(runs_of(lost)), to_bytes(text)[~lost].tobytes()

    joined = docs.join(removed, ["doc_id", "text_key"], "left").select("doc_id", "text", "runs")
    return map_rows(joined, cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
