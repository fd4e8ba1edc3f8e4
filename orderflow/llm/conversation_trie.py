"""Prefix trees of conversations: which openings conversations share, and what is saved by handling these once.

A node is a sequence of first turns. It is known by its depth and 128 bits of a hash of its turns, so that nodes are found
by grouping, however long a conversation is. What is summed over subtrees rolls up in bands of depths: nodes add to their
ancestors within a band only, then the tops of bands, seen as a tree of their own, are completed in the same way and pass
their totals to the band above. So a tree of depth d takes a number of rounds that grows with the logarithm of d.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.prefix import dense_number
from ..session import shared_dir

#: Depths in a band, and turns of one conversation that are hashed in one task: a multiple of the band.
BAND, RUN = 16, 4096

KEY = "struct<depth:bigint,a:bigint,b:bigint>"
_LEAST = -(1 << 63)


def _key(depth: Column | str, a: Column, b: Column) -> Column:
    return F.struct(F.col(depth) if isinstance(depth, str) else depth, a, b).cast(KEY)


def _group(depth: Column, size: int) -> Column:
    return F.floor((depth - 1) / size)


def _with_ancestors(rows: DataFrame, unit: int, band: int, *within: str) -> DataFrame:
    """Adds `above`: from the top of the band that holds a node's parent down to that parent, at every `unit`-th depth."""
    own = Window.partitionBy("conv_id", *within, _group(F.col("key.depth"), unit * band)).orderBy("key.depth")
    return rows.withColumn("above", F.collect_list("parent").over(own.rowsBetween(Window.unboundedPreceding, 0)))


def _prefixes(turns: DataFrame, band: int, run: int) -> DataFrame:
    """Each conversation's nodes: conv_id, key, size (characters of the last text) and above."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        "conv_id",
        F.coalesce("turn", F.lit(_LEAST)).alias("at"),
        F.char_length(text).cast("long").alias("size"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit("b"), role, text).alias("b"),
    )
    placed = dense_number(hashed, "at", "depth", ["conv_id"], tiebreak=["a", "b"])
    # A turn's hash depends on its depth, so that the exclusive or of a sequence's hashes tells its order too.
    placed = placed.select("conv_id", "depth", "size", F.xxhash64("depth", "a").alias("a"), F.xxhash64("depth", "b").alias("b"), _group(F.col("depth"), run).alias("run"))
    own = Window.partitionBy("conv_id", "run").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    within = placed.select("*", *(F.bit_xor(x).over(own).alias(f"{x}_so_far") for x in "ab"))
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("conv_id", "run").agg(F.bit_xor("a").alias("a_all"), F.bit_xor("b").alias("b_all"))
    runs = runs.select("conv_id", "run", *(F.coalesce(F.bit_xor(f"{x}_all").over(earlier), F.lit(0)).alias(f"{x}_before") for x in "ab"))
    a, b = (F.col(f"{x}_so_far").bitwiseXOR(F.col(f"{x}_before")) for x in "ab")
    parent = _key(F.col("depth") - 1, a.bitwiseXOR(F.col("a")), b.bitwiseXOR(F.col("b")))
    keyed = within.join(runs, ["conv_id", "run"]).select("conv_id", "run", "size", _key("depth", a, b).alias("key"), parent.alias("parent"))
    return _with_ancestors(keyed, 1, band, "run").select("conv_id", "key", "size", "above")


def _subtree_sums(prefixes: DataFrame, nodes: DataFrame, sums: list[str], band: int, unit: int = 1) -> DataFrame:
    """The `sums` of each node's subtree, by key.

    `nodes` are those at every `unit`-th depth, with what each adds to its own ancestors and their `above`.
    """
    total = [F.sum(x).alias(x) for x in sums]
    deepest = nodes.agg(F.max("key.depth")).first()[0] or 0
    if deepest <= unit * band:
        return nodes.select(F.explode(F.concat(F.array("key"), "above")).alias("key"), *sums).groupBy("key").agg(*total)
    top = F.col("key.depth") % (unit * band) == 0
    reached = F.when(top, F.array("key")).otherwise(F.concat(F.array("key"), "above"))
    inner = nodes.select(F.explode(reached).alias("key"), *sums).groupBy("key").agg(*total).checkpoint()
    tops = _with_ancestors(prefixes.where(top).select("conv_id", "key", F.get("above", F.lit(0)).alias("parent")), unit * band, band)
    ancestors = tops.groupBy("key").agg(F.first("above").alias("above"))
    tree = inner.where(top).join(ancestors, "key", "left").withColumn("above", F.coalesce("above", F.array().cast(f"array<{KEY}>")))
    complete = _subtree_sums(tops, tree.checkpoint(), sums, band, unit * band).checkpoint()
    passed = complete.join(nodes.select("key", "above"), "key").select(F.explode(F.slice("above", 2, band)).alias("key"), *sums)
    return inner.where(~top).unionByName(passed).unionByName(complete).groupBy("key").agg(*total)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND, run: int = RUN) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix tree of all conversations, and where each conversation ends.

    `turns` has conv_id, turn, role and text; `conversations` names further ones (conv_id) that may have no turns. Turns
    are ordered by number, null first, and equal numbers by a hash of their content, so repeated rows are turns of their
    own. Null roles and texts count as empty; rows without a conv_id are left out; no conversations give no nodes.

    Nodes have key, conv_id (their smallest member), depth (0 for the root), parent_conv_id, n_convs, n_children,
    n_leaves (childless nodes of the subtree) and saved_tokens (over the subtree, characters of a node's last text times
    its members but one). The second table has conv_id and the key of the node that is the whole conversation.
    """
    shared_dir(turns.sparkSession)
    prefixes = _prefixes(turns, band, run).checkpoint()
    named = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    root, none = _key(F.lit(0), F.lit(0), F.lit(0)), F.array().cast(f"array<{KEY}>")
    roots = named.where("conv_id is not null").distinct().select("conv_id", root.alias("key"), F.lit(0).cast("long").alias("size"), none.alias("above"))
    rows = prefixes.unionByName(roots)
    nodes = rows.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("size").alias("size"), F.first("above").alias("above"))
    nodes = nodes.withColumn("parent", F.try_element_at("above", F.lit(-1))).checkpoint()
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    leaf = (F.col("n_children") == 0).cast("long").alias("n_leaves")
    sums = _subtree_sums(prefixes, nodes.select("key", "above", leaf, ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")), ["n_leaves", "saved_tokens"], band)
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.drop("above", "size").join(parents, "parent", "left").join(sums, "key")
    columns = ["key", "conv_id", F.col("key.depth").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return nodes.select(*columns), rows.groupBy("conv_id").agg(F.max("key").alias("key"))


def fingerprint_ends(ends: DataFrame, run: int = 1 << 16) -> DataFrame:
    """By key, the SHA-256 of the conv_ids that end there: decimal, ascending and comma-joined.

    Ids are joined in runs of a bounded size, which pass in order through a hash of constant size.
    """
    run_of = F.floor(F.col("conv_id") / run).alias("run")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    runs = ends.groupBy("key", run_of).agg(ids).repartition("key").sortWithinPartitions("key", "run").select("key", "ids")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, kind = None, None, None
        for batch in batches:
            done, kind = [], batch.schema.field("key").type
            for row in range(len(batch)):
                key, text = batch["key"][row].as_py(), batch["ids"][row].as_py().encode()
                if key == now:
                    state.update(b"," + text)
                else:
                    if now is not None:
                        done.append((now, state.hexdigest()))
                    now, state = key, hashlib.sha256(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*done), (kind, pa.string()))], ["key", "ends_sha256"])
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([state.hexdigest()])], ["key", "ends_sha256"])

    return runs.mapInArrow(digest, f"key {KEY}, ends_sha256 string")
