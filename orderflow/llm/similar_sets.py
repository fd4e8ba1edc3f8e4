"""Groups of documents with similar sets of word shingles, found by PartEnum signatures.

Sets are put into bands of similar size. Two sets of one band, or of neighbouring bands, that are similar enough differ in
at most k shingles. The shingle domain is cut into parts, so many that one part has at most k2 of those differences, and
each part into smaller ones; leaving out every choice of k2 smaller parts in turn gives signatures of which the two sets
must share one. Only pairs that share a signature are compared, exactly.

Each set also has a sketch of parities: bit i tells whether it has an odd number of shingles that hash to i. Two sets differ
in at least as many shingles as their sketches differ in bits, so most pairs below the similarity are told by their sketches,
and no others are.

Shingles of very many documents would put unrelated documents under one signature. They are left out of the signatures:
that can't add differences. A set with too few other shingles for the guarantee also gets signatures of all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.lookup import bounded_broadcast
from ..session import run_dir, shared_dir, write_table
from .batches import free_shuffles, map_rows, texts
from .components import components
from .repeats import FILTER_BITS, RepeatFilter, repeat_filter
from .words import LOWER, distinct, mixed, spans, to_bytes, window_hashes, word_hashes

SHINGLE_WORDS = 5
PERCENT = 80
#: At most so many shingles count as frequent.
FREQUENT = 1 << 20
#: 64-bit words in a sketch.
SKETCH_WORDS = 16


def shingle_set(text: bytes | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, one without words has none."""
    data = LOWER[to_bytes(text)]
    words = word_hashes(data, *spans(data))
    return distinct(window_hashes(words, min(size, len(words)))) if len(words) else words


@lru_cache(maxsize=100_000)
def bands(n: int, percent: int) -> tuple[tuple[int, int], ...]:
    """The bands under which a set of n shingles is filed, each with the most differences k of a similar pair there."""
    low, band, out = 1, 0, []
    while low <= n:
        high = low * 100 // percent + 1
        most = (high - 1) * 100 // percent
        if n <= most:
            out.append((band, (high - 1 + most) * (100 - percent) // (100 + percent)))
        low, band = high, band + 1
    return tuple(out)


@lru_cache
def _choices(small: int, left_out: int) -> np.ndarray:
    """A column for each way to leave out `left_out` of `small` parts, with ones where a part stays."""
    return np.array([[j not in out for out in combinations(range(small), left_out)] for j in range(small)], dtype=np.uint64)


def _enumerate(shingles: np.ndarray, band: int, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Signatures, a row for each part; which of them stand for no shingle; and in how many parts, at least, a similar set
    shares one that stands for some (0 or less: perhaps in none)."""
    k2, small = (k, k + 5 if k else 1) if k <= 2 else (1, 3)
    parts = 1 if k <= 2 else k // 2 + 3 + k // 12
    codes = mixed(shingles, 7)
    place = (((codes >> np.uint64(32)) * np.uint64(parts * small)) >> np.uint64(32)).astype(np.int64)
    # Sums of the codes' halves are exact in floating point, as a text has fewer than 2**21 distinct shingles to a part.
    high, low = (np.bincount(place, half, parts * small).astype(np.uint64) for half in (codes >> np.uint64(32), codes & np.uint64(2**32 - 1)))
    sums = (mixed(high) + low).reshape(parts, small)
    has = np.bincount(place, minlength=parts * small).reshape(parts, small)
    kept = _choices(small, k2)
    found, bare = sums @ kept, has @ kept.astype(np.int64) == 0
    names = np.arange(found.size, dtype=np.uint64).reshape(found.shape) + np.uint64(band << 32)
    sparse = np.count_nonzero(np.count_nonzero(has, axis=1) <= k2)
    return mixed(found + mixed(names, 3), 5), bare, parts - k // (k2 + 1) - sparse


def signatures(shingles: np.ndarray, frequent: np.ndarray, percent: int = PERCENT, shared: RepeatFilter | None = None) -> np.ndarray:
    """The PartEnum signatures of a set; two sets whose Jaccard similarity reaches `percent` share one.

    With `shared`, only signatures that other sets may have too, and those only where there are enough of them for a
    similar set to exist.
    """
    if not len(shingles):
        return shingles
    at = np.minimum(np.searchsorted(frequent, shingles), max(len(frequent) - 1, 0))
    rare = shingles[frequent[at] != shingles] if len(frequent) else shingles
    out = []
    for band, k in bands(len(shingles), percent):
        for own, name in ((rare, 2 * band), (shingles, 2 * band + 1)):
            found, bare, least = _enumerate(own, name, k)
            use = ~bare if least > 0 or own is not shingles else np.ones_like(bare)
            if shared:
                use[use] = shared(found[use])
            if not shared or np.count_nonzero(use.any(axis=1)) >= least:
                out.append(found[use])
            if least > 0:
                break
    return distinct(np.concatenate(out)) if out else shingles[:0]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The parities of the numbers of shingles that hash to each of the sketch's bits."""
    bits = 64 * SKETCH_WORDS
    place = (mixed(shingles, 11) % np.uint64(bits)).astype(np.int64)
    return np.packbits((np.bincount(place, minlength=bits) & 1).astype(np.uint8)).view(np.int64)


def _may_be_similar(percent: int) -> Column:
    """Whether sets x and y of sizes n are not told apart by their sketches."""
    differ = " + ".join(f"bit_count(x.sketch[{i}] ^ y.sketch[{i}])" for i in range(SKETCH_WORDS))
    return F.expr(f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n) and {100 + percent} * ({differ}) <= {100 - percent} * (x.n + y.n)")


def frequent_shingles(docs: DataFrame, size: int = SHINGLE_WORDS, most: int = FREQUENT) -> np.ndarray:
    """Sorted hashes of shingles that very many documents hold, at most `most`.

    Tasks report shingles that repeat among their own documents; which shingles end up here changes the work, not the
    result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(shingle_set(text.as_py(), size))
                n += len(held[-1])
                if n > 8_000_000:
                    keys, held, n = np.concatenate(held), [], 0
                    yield counted(keys)
        if held:
            yield counted(np.concatenate(held))

    def counted(keys: np.ndarray) -> pa.RecordBatch:
        keys.sort()
        edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.zeros(1, dtype=np.int64)
        times = np.diff(edges)
        often = times >= 8
        found, times = keys[edges[:-1][often]].view(np.int64), times[often]
        return pa.RecordBatch.from_pydict({"key": pa.array(np.append(found, 0)), "n": pa.array(np.append(times, 0)), "total": pa.array(np.append(np.zeros(len(found), dtype=np.int64), len(keys)))})

    counts = docs.select("text").mapInArrow(count, "key long, n long, total long").groupBy("key").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    counts = counts.checkpoint()
    total = counts.agg(F.sum("total")).first()[0] or 0
    return np.sort(np.array([r[0] for r in counts.where(F.col("n") > max(100, total // most)).select("key").toLocalIterator()], dtype=np.int64).view(np.uint64))


def similar_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Each document with its number of distinct shingles and the smallest doc_id that it is linked with through others.

    Words are separated by ASCII white space, and A-Z count as a-z. Documents link when the Jaccard similarity of their
    sets of `size`-word shingles is at least `percent`. A text with fewer words is one shingle. A text without words, or
    null, links with nothing. Returns one row per row of `docs`: doc_id, n_shingles, component_id; rows without a doc_id
    link with nothing and have no component_id.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = texts(docs)
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs, size))
    shared = repeat_filter(docs.select("text"), lambda text: signatures(shingle_set(text, size), frequent.value, percent), filter_bits)
    free_shuffles(spark)

    sent: set[bytes] = set()  # by the task that runs this: equal sets are sent once

    def describe(doc_id: int | None, text: bytes | None):
        shingles = shingle_set(text, size)
        digest = xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
        if digest is None or doc_id is None or digest in sent:
            yield doc_id, len(shingles), digest, None, None, None
            return
        sent.add(digest)
        keys = signatures(shingles, frequent.value, percent, shared.value)
        sent_set = (sketch(shingles).tolist(), shingles.tobytes()) if len(keys) else (None, None)
        yield doc_id, len(shingles), digest, keys.view(np.int64).tolist(), *sent_set

    columns = "doc_id long, n_shingles long, digest binary, signatures array<long>, sketch array<long>, shingles binary"
    members = write_table(map_rows(docs, describe, columns), run_dir(spark, "similar-sets"))
    filed = members.where("doc_id is not null and digest is not null")
    # Equal sets are one class, named by its first document and represented by one row that has the set.
    classes = filed.groupBy("digest").agg(F.min("doc_id").alias("id"), F.min(F.when(F.col("signatures").isNotNull(), F.col("doc_id"))).alias("doc_id"))
    # Shingles stay where they are written, but for those that are compared.
    sent_sets = filed.where("signatures is not null and sketch is not null").select("digest", "doc_id", F.col("n_shingles").alias("n"), "signatures", "sketch")
    sets = write_table(sent_sets.join(classes, ["digest", "doc_id"]), run_dir(spark, "similar-classes"))

    free_shuffles(spark)
    filed = sets.select("id", F.explode("signatures").alias("signature")).checkpoint()
    # Sets under one signature are all compared with one of them, and then only across the groups that this leaves. The one
    # is that with most company under all its signatures: among edited copies, that is the text they come from.
    shared_by = filed.withColumn("company", F.count("*").over(Window.partitionBy("signature")))
    company = bounded_broadcast(shared_by.groupBy("id").agg(F.sum("company").alias("company")).checkpoint())
    free_shuffles(spark)
    central = F.max(F.struct("company", "id")).over(Window.partitionBy("signature"))["id"]
    hubs = filed.join(company, "id").select("id", central.alias("hub")).where("id <> hub")
    tried = hubs.select(F.least("hub", "id").alias("a"), F.greatest("hub", "id").alias("b")).distinct().checkpoint()
    free_shuffles(spark)
    x, y = (sets.select("id", "n", "sketch").alias(side) for side in "xy")
    likely = tried.join(x, F.col("a") == F.col("x.id")).join(y, F.col("b") == F.col("y.id")).where(_may_be_similar(percent))
    links = _similar(likely.select("a", "b").checkpoint(), sets, members, percent).checkpoint()
    free_shuffles(spark)
    roots = components(links)
    rooted = filed.join(roots, filed["id"] == roots["node"], "left").select("signature", "id", F.coalesce("root", "id").alias("root"))
    several = rooted.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("signature").checkpoint()
    free_shuffles(spark)
    rooted = rooted.join(several, "signature").checkpoint()
    free_shuffles(spark)
    rooted = rooted.join(sets.select("id", "n", "sketch"), "id")
    x, y = rooted.alias("x"), rooted.alias("y")
    across = x.join(y, F.expr("x.signature = y.signature and x.id < y.id and x.root <> y.root") & _may_be_similar(percent))
    across = across.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct().join(tried, ["a", "b"], "left_anti").checkpoint()
    roots = components(links.union(_similar(across, sets, members, percent)))

    known = classes.join(roots, classes["id"] == roots["node"], "left").select("digest", F.coalesce("root", "id").alias("component_id"))
    joined = members.join(known, "digest", "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def _similar(pairs: DataFrame, sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs a, b whose sets reach the similarity; `members` holds the sets' shingles."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    needed = bounded_broadcast(sets.select("id", "digest", "doc_id").join(ids, "id", "left_semi"))
    own = members.where("shingles is not null").select("digest", "doc_id", "shingles").join(needed, ["digest", "doc_id"])
    x, y = (own.select(F.col("id").alias(side), F.col("shingles").alias(column)) for side, column in (("a", "x"), ("b", "y")))
    sides = pairs.join(x, "a").join(y, "b")

    def compare(a: int, b: int, x: bytes, y: bytes):
        x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
        common = len(x) + len(y) - len(distinct(np.concatenate([x, y])))
        if 100 * common >= percent * (len(x) + len(y) - common):
            yield a, b

    return map_rows(sides.select("a", "b", "x", "y"), compare, "a long, b long")
