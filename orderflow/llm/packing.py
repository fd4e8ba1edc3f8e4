"""Packing of tokenized documents into as few training sequences as possible.

Only the number of pieces of each length matters for how they fit together, and there are no more lengths than tokens in
a sequence. So the packing is planned on these counts, and pieces take their places in the plan by their rank among the
pieces of their length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from .batches import groups, kept_by_worker, texts, values

CAPACITY = 2048
END = b"\0\0\0\0"
_ENDINGS = b".,;:!?"
#: New words that are encoded as one text, and bytes of texts whose new words are looked for together.
_TOGETHER, _TEXTS = 2_000, 2_000_000


class WordEncoder(dict):
    """The token ids of each word so far, as little-endian 32-bit numbers.

    The tokenizer splits at white space and gives a word the same ids wherever it stands, so each word is encoded once.
    """

    def __init__(self, path: str, most: int = 400_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.letters, self.most = Tokenizer.from_file(path), Tokenizer.from_file(path), most
        # Words of letters need no splitting but at white space, which is much faster.
        spaces = [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(spaces)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text."""
        split = [(text if b"<|" in text else text.lower()).split() for text in texts]
        new = set(chain.from_iterable(split)).difference(self)
        parts = {part for word in new for part in self.parts(word)}.difference(self)
        letters = [part for part in parts if part.isalpha() or part.decode("utf-8", "replace").lower().isalpha()]
        for at in range(0, len(letters), _TOGETHER):
            self.update(self.encode_letters(letters[at : at + _TOGETHER]))
        self.update(self.encode_each([part for part in parts if part not in self]))
        self.update([(word, b"".join(map(self.__getitem__, self.parts(word)))) for word in new if word not in self])
        ids = [b"".join(map(self.__getitem__, words)) for words in split]
        if len(self) > self.most:
            self.clear()
        return ids

    def encode_each(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        found = self.tokenizer.encode_batch_fast([x.decode("utf-8", "replace") for x in words], add_special_tokens=False)
        return ((x, np.array(e.ids, dtype="<u4").tobytes()) for x, e in zip(words, found))

    def encode_letters(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """The ids of words of letters, encoded as one text, in which one token ends each word."""
        ids = np.array(self.letters.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = 4 * (np.flatnonzero(self.last[ids]) + 1)
        if len(ends) != len(words):
            return self.encode_each(words)
        raw, ends = ids.tobytes(), ends.tolist()
        return ((word, raw[start:end]) for word, start, end in zip(words, [0, *ends], ends))

    @staticmethod
    def parts(word: bytes) -> tuple[bytes, ...]:
        """The word, or its letters and the marks after them, which have ids of their own."""
        stem = word.rstrip(_ENDINGS)
        return (stem, word[len(stem) :]) if stem != word and stem[-1:].isalpha() else (word,)


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Documents as token ids, each followed by id 0, and cut only where longer than `capacity`.

    Returns doc_id, piece (from 0), start (the document's ids before it), length and ids_crc32.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = kept_by_worker(f"words of {tokenizer}", lambda: WordEncoder(tokenizer))
        for batch in batches:
            out, doc_ids = [], values(batch["doc_id"])
            for held in groups(batch["text"], _TEXTS):
                for doc_id, ids in zip(islice(doc_ids, len(held)), encoder.encode(held)):
                    ids += END
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        out.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            if out:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return texts(docs).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for `counts` pieces of each length: rows of length, first rank, number, first sequence and offset.

    The n-th piece of a row goes to the n-th sequence from its first. Lengths above a third of the capacity, of which no
    three fit, are matched first: the longest left with the longest that still fits. Shorter ones then fill the smallest
    gap that takes them, longest first.
    """
    left, placed, out, sequences = Counter({k: v for k, v in counts.items() if v}), Counter(), [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # by size: runs of sequences, as first and number
    sizes: list[int] = []

    def place(length: int, number: int, first: int, gap: int) -> None:
        out.append((length, placed[length], number, first, capacity - gap))
        placed[length] += number
        left[length] -= number

    def open_gap(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                insort(sizes, gap)
            gaps.setdefault(gap, []).append((first, number))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        at = bisect_right(large, capacity - length) - 1
        mate = large[at] if at >= 0 else None
        number = left[length] if mate is None else left[length] // 2 if mate == length else min(left[length], left[mate])
        if not number:  # one is left, and only its own length would fit: try the next shorter mate
            mate, number = (large[at - 1], 1) if at else (None, 1)
        place(length, number, sequences, capacity)
        if mate:
            place(mate, number, sequences, capacity - length)
        open_gap(capacity - length - (mate or 0), sequences, number)
        sequences += number
        large = [x for x in large if left[x]]

    for length in sorted((x for x in left if left[x] and 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                fresh = -(-left[length] // (capacity // length))
                open_gap(capacity, sequences, fresh)
                sequences += fresh
                continue
            gap = sizes[at]
            first, number = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            each = min(gap // length, left[length])
            full = min(number, left[length] // each)
            for k in range(each):
                place(length, full, first, gap - k * length)
            open_gap(gap - each * length, first, full)
            open_gap(gap, first + full, number - full)
    return out


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most `capacity` tokens.

    `tokenizer` is the path of a tokenizers file that lower-cases and splits at white space, present on all machines. A
    null text counts as empty and is the one id 0. Returns the columns of `pieces` with sequence_id and offset; the pieces
    of a sequence follow each other without gaps from offset 0. Repeated rows are packed each.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    chunks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = pieces(docs, tokenizer, capacity).withColumn("chunk", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(chunks))).checkpoint()
    counts = cut.groupBy("length", "chunk").count()
    places = plan({r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("count")).collect()}, capacity)
    table = spark.createDataFrame(places, "length long, first_rank long, number long, first_sequence long, offset long")
    before = F.sum("count").over(Window.partitionBy("length").orderBy("chunk")) - F.col("count")
    within = F.row_number().over(Window.partitionBy("length", "chunk").orderBy("doc_id", "piece", "start", "ids_crc32"))
    ranked = cut.withColumn("within", within).join(counts.withColumn("before", before).drop("count"), ["length", "chunk"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("within") - 1)
    own = (ranked["length"] == table["length"]) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("number"))
    sequence = (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id")
    return ranked.join(F.broadcast(table), own).select("doc_id", "piece", "start", ranked["length"], "ids_crc32", sequence, "offset")
