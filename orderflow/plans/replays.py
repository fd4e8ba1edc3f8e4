"""Replays of interleaved command logs, one command at a time in seq order.

Each name's rows form a queue in insertion order: removals and deletes take
the front (the lowest pos), updates act on the front, and adds join the
back.  A removal fails when the queue is empty, and the number of failures
so far is the running maximum of (removal attempts - arrivals), floored at
zero.  With that identity every command's effect follows from running sums
and maxima per name -- window functions -- with no per-row loop.

Only the ids of added rows depend on other names (the next id is the
current maximum id + 1, and removals can lower that maximum); they are
numbered in segments of the log (:func:`assign_ids`).
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.prefix import dense_number, running
from orderflow.session import shared_dir

NO_TIME = -(1 << 62)


def queue_state(events: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add queue columns to per-group events carrying ``_arr`` (1 for an
    arrival) and ``_dep`` (1 for a removal attempt):

    ``_A`` arrivals so far (an arrival's 1-based queue index), ``_D_before``
    successful removals before the event, ``_removed`` whether this attempt
    removed the front, ``_alive`` whether the queue is non-empty before it.
    """
    w = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    e = events.withColumn("_A", F.sum("_arr").over(w)).withColumn("_R", F.sum("_dep").over(w))
    e = e.withColumn("_F", F.greatest(F.lit(0), F.max(F.col("_R") - F.col("_A")).over(w)))
    e = e.withColumn("_D", F.col("_R") - F.col("_F"))
    wl = Window.partitionBy(*group).orderBy(*order)
    e = e.withColumn("_D_before", F.coalesce(F.lag("_D").over(wl), F.lit(0)))
    e = e.withColumn("_removed", (F.col("_dep") == 1) & (F.col("_D") > F.col("_D_before")))
    return e.withColumn("_alive", (F.col("_A") - F.col("_arr")) > F.col("_D_before"))


def _assign_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    segment = None
    for pdf in batches:
        out = []
        for own, kind, ref, known in zip(pdf["_segment"], pdf["_kind"], pdf["_ref"], pdf["_id"]):
            if own != segment:
                # Later segments number from the row before them, which is never removed.
                segment, alive, ids, gone = own, [0] if own else [], {}, Counter()
            if kind == 1:
                gone[ids.get(ref)] += 1
                continue
            while alive and gone[-alive[0]]:
                gone[-heapq.heappop(alive)] -= 1
            ids[ref] = int(known) if kind == 0 else (-alive[0] if alive else -1) + 1
            heapq.heappush(alive, -ids[ref])
            if kind == 2:
                out.append((own, ref, ids[ref]))
        yield pd.DataFrame(out, columns=["_segment", "_ref", "_number"]).astype("int64")


def assign_ids(rows: DataFrame, chunk_size: int = 1 << 16) -> DataFrame:
    """Ids for added rows: current max id + 1 at each add.

    ``rows``: _ref (unique row reference), id (known for existing rows, null
    for added), add_seq (null for existing), removed_seq (null if kept).
    Returns _ref, id for the added rows.

    The greatest id never falls below that of a row that is never removed.  So
    each such add ends a segment, and the ids after it count on from its own:
    segments are numbered side by side, and their lengths are summed up.
    """
    existing, added = rows.where("add_seq is null"), rows.where("add_seq is not null")
    lasting = F.col("removed_seq").isNull().cast("bigint")
    chunk = F.floor(F.col("add_seq") / chunk_size)
    placed = running(added.withColumn("_lasting", lasting), [], ["add_seq"], "_lasting", chunk, "_segment", inclusive=False)
    placed = placed.withColumn("_segment", F.coalesce("_segment", F.lit(0)).cast("bigint"))
    kept = existing.agg(F.coalesce(F.max(F.when(F.col("removed_seq").isNull(), F.col("id"))), F.lit(-1))).scalar()
    first = existing.where(F.col("id") >= kept).withColumn("_segment", F.lit(0).cast("bigint"))

    def event(events: DataFrame, time: Column, kind: int) -> DataFrame:
        return events.select("_segment", time.alias("_t"), F.lit(kind).alias("_kind"), "_ref", F.coalesce("id", F.lit(-1)).alias("_id"))

    removed = F.col("removed_seq")
    events = event(first, F.lit(NO_TIME), 0).unionByName(event(placed, F.col("add_seq"), 2))
    events = events.unionByName(event(first.where(removed.isNotNull()), removed, 1)).unionByName(event(placed.where(removed.isNotNull()), removed, 1))
    ordered = events.repartition("_segment").sortWithinPartitions("_segment", "_t", "_kind", "_ref")
    numbered = ordered.mapInPandas(_assign_ids, "_segment bigint, _ref bigint, _number bigint")

    ends = numbered.join(added.where("removed_seq is null").select("_ref"), "_ref").select("_segment", "_number")
    bases = running(ends, [], ["_segment"], "_number", F.floor(F.col("_segment") / chunk_size), "_base")
    bases = bases.select((F.col("_segment") + 1).alias("_segment"), "_base")
    return numbered.join(bases, "_segment", "left").select("_ref", (F.coalesce("_base", F.lit(0)) + F.col("_number")).alias("id"))


def _replay_rows(
    table: DataFrame,
    commands: DataFrame,
    payload: Sequence[str],
    add_payload: dict[str, Column],
    valid_add: Column,
    remove_op: str,
    max_pos: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Queue replay shared by the catalog and user tables.

    Returns (rows, events): rows with their queue index and removal seq,
    events with queue columns for each command.  ``max_pos`` is the largest
    pos the table ever held, when it is more than its current maximum.
    """
    current = table.agg(F.coalesce(F.max("pos"), F.lit(-1))).scalar()
    max_pos = current if max_pos is None else F.greatest(current, F.lit(max_pos))
    adds = dense_number(commands.where((F.col("op") == "add") & valid_add), "seq", "_add_no")
    add_rows = adds.select(
        F.lit(1).alias("_phase"),
        "seq",
        (max_pos + F.col("_add_no")).alias("pos"),
        "name",
        F.lit(None).cast("bigint").alias("id"),
        *[add_payload[c].alias(c) for c in payload],
        F.lit("add").alias("op"),
        F.lit(1).alias("_arr"),
        F.lit(0).alias("_dep"),
    )
    existing = table.select(
        F.lit(0).alias("_phase"),
        F.lit(None).cast("bigint").alias("seq"),
        "pos",
        "name",
        "id",
        *payload,
        F.lit(None).cast("string").alias("op"),
        F.lit(1).alias("_arr"),
        F.lit(0).alias("_dep"),
    )
    others = commands.where(F.col("op") != "add").select(
        F.lit(1).alias("_phase"),
        "seq",
        F.lit(None).cast("bigint").alias("pos"),
        "name",
        F.lit(None).cast("bigint").alias("id"),
        *[F.lit(None).cast(table.schema[c].dataType).alias(c) for c in payload],
        "op",
        F.lit(0).alias("_arr"),
        (F.col("op") == remove_op).cast("int").alias("_dep"),
    )
    events = queue_state(existing.unionByName(add_rows).unionByName(others), ["name"], ["_phase", "seq", "pos"])
    arrivals = events.where(F.col("_arr") == 1).select(
        "name", F.col("_A").alias("_index"), "pos", "id", "seq", *payload
    )
    removals = events.where(F.col("_removed")).select(
        "name", F.col("_D").alias("_index"), F.col("seq").alias("removed_seq")
    )
    rows = arrivals.join(removals, ["name", "_index"], "left").withColumnRenamed("seq", "add_seq")
    return rows, events


def _with_ids(rows: DataFrame) -> DataFrame:
    refs = rows.withColumn("_ref", F.col("pos"))
    shared_dir(rows.sparkSession)
    ids = assign_ids(refs.select("_ref", "id", "add_seq", "removed_seq").checkpoint())
    return refs.join(ids.withColumnRenamed("id", "_new_id"), "_ref", "left").withColumn(
        "id", F.coalesce(F.col("id"), F.col("_new_id"))
    ).drop("_new_id", "_ref")


def _catalog_rows(catalog: DataFrame, commands: DataFrame, max_pos: int | None = None) -> tuple[DataFrame, DataFrame]:
    return _replay_rows(
        catalog.select("pos", "id", "name", "price", "stock"),
        commands,
        ["price", "stock"],
        {"price": F.col("price"), "stock": F.col("quantity")},
        F.col("price").isNotNull() & F.col("quantity").isNotNull(),
        "remove",
        max_pos,
    )


def stock_history(catalog: DataFrame, commands: DataFrame) -> DataFrame:
    """The stock of each name's current product from each command on: name, seq (null: from the start) and stock (null if
    no product has that name then)."""
    rows, events = _catalog_rows(catalog, commands)
    restocks = commands.where("op = 'restock'").select("seq", F.col("quantity").cast("decimal(38,0)").alias("_delivered"))
    delivered = F.when(F.col("_alive"), F.col("_delivered"))
    # While a product is the current one, no other of its name is removed.
    current = Window.partitionBy("name", "_D").orderBy("_phase", "seq", "pos").rowsBetween(Window.unboundedPreceding, 0)
    steps = events.select("name", "seq", "_phase", "pos", "_A", "_D", "_alive").join(restocks, "seq", "left")
    steps = steps.withColumn("_added", F.coalesce(F.sum(delivered).over(current), F.lit(0))).withColumn("_index", F.col("_D") + 1)
    steps = steps.join(rows.select("name", "_index", "stock"), ["name", "_index"], "left")
    stock = (F.col("stock") + F.col("_added")).try_cast("bigint")
    return steps.select("name", "seq", F.when(F.col("_A") > F.col("_D"), stock).alias("stock"))


def apply_product_commands(catalog: DataFrame, commands: DataFrame, max_pos: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Replay the catalog command log.  Returns (catalog, rejects)."""
    rows, events = _catalog_rows(catalog, commands, max_pos)
    updates = events.where(F.col("op").isin("restock", "reprice"))
    needed = F.when(F.col("op") == "restock", F.col("_q")).otherwise(F.col("_p"))
    cmd = commands.select(F.col("seq").alias("_cseq"), F.col("quantity").alias("_q"), F.col("price").alias("_p"))
    updates = updates.join(cmd, updates["seq"] == cmd["_cseq"], "inner")
    reason = F.when(needed.isNull(), F.concat(F.lit("null "), F.when(F.col("op") == "restock", F.lit("quantity")).otherwise(F.lit("price")))).when(
        ~F.col("_alive"), F.lit("no current product")
    )
    updates = updates.withColumn("reason", reason).withColumn("_target", F.col("_D_before") + 1)
    bad_adds = commands.where(
        (F.col("op") == "add") & (F.col("price").isNull() | F.col("quantity").isNull())
    ).select("seq", "op", "name", F.lit("null price or quantity").alias("reason"))
    rejects = updates.where(F.col("reason").isNotNull()).select("seq", "op", "name", "reason").unionByName(bad_adds)
    applied = updates.where(F.col("reason").isNull())
    effects = applied.groupBy("name", F.col("_target").alias("_index")).agg(
        F.sum(F.when(F.col("op") == "restock", F.col("_q").cast("decimal(38,0)"))).alias("_restock"),
        F.max_by(F.when(F.col("op") == "reprice", F.col("_p")), F.when(F.col("op") == "reprice", F.col("seq"))).alias("_price"),
    )
    rows = rows.join(effects, ["name", "_index"], "left")
    rows = rows.withColumn("price", F.coalesce(F.col("_price"), F.col("price"))).withColumn(
        "stock",
        F.coalesce((F.col("stock").cast("decimal(38,0)") + F.col("_restock")).try_cast("bigint"), F.col("stock")),
    )
    final = _with_ids(rows).where(F.col("removed_seq").isNull())
    return final.select("pos", "id", "name", "price", "stock"), rejects


def apply_user_commands(users: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay the user command log.  Returns (users, delete outcomes)."""
    payload = ["age", "payment_methods"]
    rows, events = _replay_rows(
        users.select("pos", "id", "name", *payload),
        commands,
        payload,
        {"age": F.col("age"), "payment_methods": F.col("payment_methods")},
        F.lit(True),
        "delete",
    )
    deletes = events.where(F.col("op") == "delete").select("seq", "name", "_removed", "_D")
    positions = rows.select("name", "_index", F.col("pos").alias("removed_pos"))
    outcomes = deletes.join(
        positions, (deletes["name"] == positions["name"]) & (deletes["_D"] == positions["_index"]) & deletes["_removed"], "left"
    ).select(deletes["seq"], deletes["name"], F.col("_removed").alias("deleted"), "removed_pos")
    final = _with_ids(rows).where(F.col("removed_seq").isNull())
    return final.select("pos", "id", "name", *payload), outcomes


def replay_contract_events(events: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replay opens, adds and cancels in seq order.

    An add needs an earlier open of its exact name; a cancel removes the
    holder's remaining contract of that id with the lowest add_seq.
    Returns (holders, contracts, rejects).
    """
    from orderflow.operators.catalog import _contract_rows, holder_by_name, open_contract_holders

    holders = open_contract_holders(events)
    first = holder_by_name(holders)
    cmds = events.where(F.col("op").isin("add", "cancel")).join(first, "holder", "left")
    opened = F.col("holder_id").isNotNull() & (F.col("open_seq") < F.col("seq"))
    no_holder = cmds.where(~opened | F.col("holder_id").isNull()).select(
        "seq", "op", "holder", "contract_id", F.lit("no holder").alias("reason")
    )
    valid = cmds.where(opened).withColumn("_arr", (F.col("op") == "add").cast("int")).withColumn(
        "_dep", (F.col("op") == "cancel").cast("int")
    )
    q = queue_state(valid, ["holder_id", "contract_id"], ["seq"])
    adds = q.where(F.col("op") == "add")
    removed = q.where(F.col("_removed")).select("holder_id", "contract_id", F.col("_D").alias("_A"))
    remaining = adds.join(removed, ["holder_id", "contract_id", "_A"], "left_anti")
    contracts = _contract_rows(remaining)
    not_held = q.where((F.col("op") == "cancel") & ~F.col("_removed")).select(
        "seq", "op", "holder", "contract_id", F.lit("contract not held").alias("reason")
    )
    return holders, contracts, no_holder.unionByName(not_held)
