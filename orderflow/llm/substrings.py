"""Removal of word windows that occur in an earlier document.

A count-min prefilter finds the windows that may be repeated; only these are grouped, exactly. To keep copied documents
and widespread passages from being grouped window by window once for each copy, maximal runs of candidate windows are
collapsed first: equal runs are represented by that of the smallest document id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .batches import map_rows, texts, values
from .repeats import FILTER_BITS, repeat_filter
from .words import covered, distinct, spans, to_bytes, window_hashes, word_hashes

WORDS = 13
KEPT = pa.struct({"n_words": pa.int64(), "n_removed": pa.int64(), "text": pa.binary()})


def _windows(text: bytes | None, size: int) -> np.ndarray:
    data = to_bytes(text)
    return window_hashes(word_hashes(data, *spans(data)), size)


def runs_of(flags: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each maximal run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def repeated_windows(docs: DataFrame, size: int = WORDS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """For each document with windows to remove: doc_id, whole (start and end of runs of windows that all occur in an
    earlier document) and keys (hashes of single windows that do, eight bytes each)."""
    docs = texts(docs).where("doc_id is not null")
    repeated = repeat_filter(docs.select("text"), lambda text: _windows(text, size), filter_bits)

    sent: set[bytes] = set()  # by the task that runs this: a run's windows need not be sent again

    def candidates(doc_id: int, text: bytes | None):
        keys = _windows(text, size)
        for start, end in runs_of(repeated.value(keys)):
            windows = keys[start:end].tobytes()
            run = xxhash.xxh3_128_digest(windows)
            yield run, doc_id, start, end, None if run in sent else windows
            sent.add(run)

    runs = map_rows(docs, candidates, "run binary, doc_id long, start int, end int, windows binary")
    firsts = runs.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.first("windows", ignorenulls=True).alias("windows"))

    def single(run: bytes, first_id: int, windows: bytes):
        for key in distinct(np.frombuffer(windows, dtype=np.int64)).tolist():
            yield first_id, key

    # Runs differ from each other, so no single window can be in more than a small part of these rows.
    earliest = F.min("first_id").over(Window.partitionBy("key"))
    singles = (
        map_rows(firsts.select("run", "first_id", "windows"), single, "first_id long, key long")
        .withColumn("earliest", earliest)
        .where("earliest < first_id")
        .select(F.col("first_id").alias("doc_id"), F.lit(None).cast("struct<start:int,end:int,run:binary>").alias("run"), "key")
    )
    known = runs.select("run", "doc_id", "start", "end").join(firsts.select("run", "first_id"), "run").where("doc_id > first_id")
    whole = known.select("doc_id", F.struct("start", "end", "run").alias("run"), F.lit(None).cast("long").alias("key"))
    return whole.unionByName(singles).groupBy("doc_id").agg(F.collect_set("run").alias("whole"), F.collect_set("key").alias("keys"))


def _cut(docs: DataFrame, size: int, filter_bits: int) -> DataFrame:
    """`docs` with a column _cut: n_words, n_removed and, where words go, the text of the kept ones."""
    removed = repeated_windows(docs, size, filter_bits).select("doc_id", F.struct("whole", "keys").alias("_gone"))

    def keep(text: bytes | None, gone: dict | None) -> tuple[int, int, bytes | None]:
        words = (text or b"").split()
        if gone is None:
            return len(words), 0, None
        own = _windows(text, size)
        lost = np.isin(own.view(np.int64), np.array(gone["keys"], dtype=np.int64))
        for run in gone["whole"]:
            if xxhash.xxh3_128_digest(own[run["start"] : run["end"]].tobytes()) == run["run"]:
                lost[run["start"] : run["end"]] = True
        lost = covered(np.flatnonzero(lost), size, len(words))
        return len(words), int(lost.sum()), b" ".join(word for word, out in zip(words, lost.tolist()) if not out)

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,text:binary>")
    def cut(text: pa.Array, gone: pa.Array) -> pa.Array:
        made = [keep(a, b) for a, b in zip(values(text), values(gone))]
        return pa.array([dict(zip(("n_words", "n_removed", "text"), row)) for row in made], KEPT)

    return docs.join(removed, "doc_id", "left").withColumn("_cut", cut(F.col("text").cast("binary"), "_gone"))


def _text() -> Column:
    return F.when(F.col("_cut.n_removed") > 0, F.col("_cut.text").cast("string")).otherwise(F.col("text")).alias("text")


def remove_repeats(docs: DataFrame, size: int = WORDS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """`docs`, all columns kept, without the words covered by a window of `size` words that also starts in an earlier
    document.

    Words are separated by ASCII white space; "earlier" means a smaller doc_id, and windows are judged on the input. A text
    that loses words has the kept ones joined by one space; others stay unchanged, as do texts that are null or shorter than
    a window. Rows without a doc_id stay unchanged and remove nothing. Rows that share a doc_id don't remove each other's
    words, and each loses the windows found for any of them.
    """
    return _cut(docs, size, filter_bits).select(*[_text() if c == "text" else F.col(c) for c in docs.columns])


def count_repeats(docs: DataFrame, size: int = WORDS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """For each row of `docs`: doc_id, n_words, n_removed and text, as `remove_repeats` leaves it."""
    return _cut(docs.select("doc_id", "text"), size, filter_bits).select("doc_id", "_cut.n_words", "_cut.n_removed", _text())
