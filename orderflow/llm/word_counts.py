"""Word frequencies of a corpus, and the probability of texts under them with one added to each count."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir, shared_dir, write_table
from .batches import groups, map_rows
from .words import LOWER, spans, to_bytes, word_hashes

#: Follows the words of each text and counts as one.
END = np.uint64(0)
#: At most so many frequent words are sent to all tasks; the others' counts are joined.
FREQUENT = 1 << 17


def tokens(text: bytes | None) -> np.ndarray:
    """Hashes of the text's words in lower case, and of its end."""
    data = LOWER[to_bytes(text)]
    return np.append(word_hashes(data, *spans(data)), END)


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word stands in the rows of `texts` (one binary column): word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held in groups(batch.column(0), 8_000_000):
                keys = np.concatenate([tokens(text) for text in held])
                keys.sort()
                edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
                yield pa.RecordBatch.from_pydict({"word": keys[edges[:-1]].view(np.int64), "n": np.diff(edges)})

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score(docs: DataFrame, learned: DataFrame, model: Callable[[bytes | None], float] | None = None, most: int = FREQUENT) -> DataFrame:
    """Each row of `docs` (doc_id, held_out, text as binary) with its log10 probability under word counts and a model.

    The word counts are those of `learned` (one binary column). Returns doc_id, held_out, n_tokens, n_known (tokens with a
    count), train_tokens, base_score and score, which is the model's, or without a model that of a column score in `docs`.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    counts = count_words(learned).checkpoint()
    # By powers of two of the count: how many words there are, and how many tokens.
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count("*"), F.sum("n")).orderBy(F.desc("power")).collect()
    total, words = sum(r[2] for r in sizes), sum(r[1] for r in sizes)
    least, held = 2**63 - 1, 0
    for power, number, _ in sizes:
        held += number
        if held > most:
            break
        least = 2**power
    rows = sorted(counts.where(F.col("n") >= least).toLocalIterator())
    often = spark.sparkContext.broadcast((np.array([r[0] for r in rows], dtype=np.int64), np.array([r[1] for r in rows], dtype=np.int64)))

    def measure(doc_id: int, held_out: bool, text: bytes | None, scored: float | None = None):
        words, numbers = often.value
        own = tokens(text).view(np.int64)
        at = np.minimum(np.searchsorted(words, own), max(len(words) - 1, 0))
        known = words[at] == own if len(words) else np.zeros(len(own), dtype=bool)
        row[0] += 1
        name = (TaskContext.get().partitionId() << 40) + row[0]
        yield name, doc_id, held_out, len(own), int(known.sum()), float(np.log10(numbers[at[known]] + 1).sum()), model(text) if model else scored, own[~known].tolist()

    row = [0]
    columns = "row long, doc_id long, held_out boolean, n_tokens long, known long, sum double, score double, rare array<long>"
    measured = write_table(map_rows(docs.select("doc_id", "held_out", "text", *([] if model else ["score"])), measure, columns), run_dir(spark, "scores"))
    rare = measured.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("n") < least), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rest"))
    base = F.col("sum") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total + words + 1)))
    return measured.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
    )
