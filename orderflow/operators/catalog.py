"""Catalog, user and contract tables maintained from command logs.

Bulk forms (add, restock, remove, reprice, delete, cancel) are set-based:
the k-th command of a name acts on the name's k-th row in insertion order,
which a row number per name expresses directly.  Replays of an interleaved
command log, where a command sees every earlier effect, are folds per name
in seq order (see :mod:`orderflow.plans.replays`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.prefix import dense_number
from orderflow.operators.lookup import first_by_name

CATALOG_COLS = ["pos", "id", "name", "price", "stock"]
USER_COLS = ["pos", "id", "name", "age", "payment_methods"]
CONTRACT_COLS = ["holder_id", "add_seq", "contract_id", "order_id", "products"]


def _append_numbered(table: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Append ``new`` rows (with ``seq``) after ``table``: id and pos continue
    from the table's maxima, in seq order."""
    max_id = table.agg(F.coalesce(F.max("id"), F.lit(-1))).scalar()
    max_pos = table.agg(F.coalesce(F.max("pos"), F.lit(-1))).scalar()
    numbered = dense_number(new, "seq", "_n")
    added = numbered.withColumn("id", max_id + F.col("_n")).withColumn("pos", max_pos + F.col("_n"))
    return table.select(*columns).unionByName(added.select(*columns))


def add_products(catalog: DataFrame, commands: DataFrame) -> DataFrame:
    """Insert one product per add command with a price and a quantity."""
    adds = commands.where(
        (F.col("op") == "add") & F.col("price").isNotNull() & F.col("quantity").isNotNull()
    ).select("seq", "name", "price", F.col("quantity").alias("stock"))
    return _append_numbered(catalog, adds, CATALOG_COLS)


def restock_products(catalog: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add each name's delivered quantities to its lowest-pos row.

    Returns (catalog, rejects); unknown names and null quantities are rejected.
    """
    restocks = commands.where(F.col("op") == "restock")
    names = catalog.select(F.col("name").alias("_known")).distinct()
    checked = restocks.join(names, restocks["name"] == names["_known"], "left")
    reason = F.when(F.col("quantity").isNull(), F.lit("null quantity")).when(
        F.col("_known").isNull(), F.lit("unknown product")
    )
    checked = checked.withColumn("reason", reason)
    rejects = checked.where(F.col("reason").isNotNull()).select("seq", "op", "name", "quantity", "reason")
    delta = checked.where(F.col("reason").isNull()).groupBy("name").agg(
        F.sum(F.col("quantity").cast("decimal(38,0)")).alias("_delta")
    )
    first = first_by_name(catalog, []).select(F.col("name").alias("_n"), F.col("pos").alias("_fpos"))
    targets = first.join(delta, first["_n"] == delta["name"]).select("_fpos", "_delta")
    out = catalog.join(targets, catalog["pos"] == targets["_fpos"], "left").select(
        "pos",
        "id",
        "name",
        "price",
        F.coalesce((F.col("stock").cast("decimal(38,0)") + F.col("_delta")).try_cast("bigint"), F.col("stock")).alias(
            "stock"
        ),
    )
    return out, rejects


def remove_by_name(table: DataFrame, commands: DataFrame, name: str = "name", pos: str = "pos") -> DataFrame:
    """Add ``_rank`` (1 = lowest pos per name) and ``_removes`` (commands of the name)."""
    counts = commands.groupBy(F.col(name).alias("_cname")).agg(F.count(F.lit(1)).alias("_removes"))
    w = Window.partitionBy(name).orderBy(pos)
    ranked = table.withColumn("_rank", F.row_number().over(w))
    return ranked.join(counts, ranked[name] == counts["_cname"], "left").drop("_cname")


def remove_products(catalog: DataFrame, commands: DataFrame) -> DataFrame:
    """For a name with k removes, drop its k lowest-pos rows."""
    removes = commands.where(F.col("op") == "remove")
    marked = remove_by_name(catalog, removes)
    return marked.where(F.col("_removes").isNull() | (F.col("_rank") > F.col("_removes"))).select(*CATALOG_COLS)


def reprice_products(catalog: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set each name's lowest-pos row to the price of its last reprice command.

    Returns (catalog, rejects); unknown names and null prices are rejected.
    """
    reprices = commands.where(F.col("op") == "reprice")
    names = catalog.select(F.col("name").alias("_known")).distinct()
    checked = reprices.join(names, reprices["name"] == names["_known"], "left")
    reason = F.when(F.col("price").isNull(), F.lit("null price")).when(
        F.col("_known").isNull(), F.lit("unknown product")
    )
    checked = checked.withColumn("reason", reason)
    rejects = checked.where(F.col("reason").isNotNull()).select("seq", "op", "name", "price", "reason")
    last = checked.where(F.col("reason").isNull()).groupBy("name").agg(F.max_by("price", "seq").alias("_price"))
    first = first_by_name(catalog, []).select(F.col("name").alias("_n"), F.col("pos").alias("_fpos"))
    targets = first.join(last, first["_n"] == last["name"]).select("_fpos", "_price")
    out = catalog.join(targets, catalog["pos"] == targets["_fpos"], "left").select(
        "pos", "id", "name", F.coalesce(F.col("_price"), F.col("price")).alias("price"), "stock"
    )
    return out, rejects


def add_users(users: DataFrame, commands: DataFrame) -> DataFrame:
    """Insert one user per add command, age and payment methods as given."""
    adds = commands.where(F.col("op") == "add").select("seq", "name", "age", "payment_methods")
    return _append_numbered(users, adds, USER_COLS)


def delete_users(users: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The j-th delete of a name removes the name's j-th lowest-pos user.

    Returns (users, outcomes) with one outcome per delete command.
    """
    deletes = commands.where(F.col("op") == "delete").select("seq", "name")
    wd = Window.partitionBy("name").orderBy("seq")
    numbered = deletes.withColumn("_j", F.row_number().over(wd))
    wu = Window.partitionBy("name").orderBy("pos")
    ranked = users.withColumn("_rank", F.row_number().over(wu))
    hits = ranked.select(F.col("name").alias("_un"), "_rank", F.col("pos").alias("removed_pos"))
    outcomes = numbered.join(
        hits, (numbered["name"] == hits["_un"]) & (numbered["_j"] == hits["_rank"]), "left"
    ).select("seq", "name", F.col("removed_pos").isNotNull().alias("deleted"), "removed_pos")
    counts = deletes.groupBy(F.col("name").alias("_cname")).agg(F.count(F.lit(1)).alias("_k"))
    kept = (
        ranked.join(counts, ranked["name"] == counts["_cname"], "left")
        .where(F.col("_k").isNull() | (F.col("_rank") > F.col("_k")))
        .select(*USER_COLS)
    )
    return kept, outcomes


# ----------------------------------------------------------------- contracts


def open_contract_holders(events: DataFrame) -> DataFrame:
    """One holder per open command, numbered 0, 1, 2, ... in seq order."""
    opens = events.where(F.col("op") == "open").select("seq", F.col("holder").alias("name"))
    numbered = dense_number(opens, "seq", "_n")
    return numbered.select(
        (F.col("_n") - 1).alias("holder_id"), "name", F.col("seq").alias("open_seq"), F.lit(0).cast("bigint").alias("contracts")
    )


def holder_by_name(holders: DataFrame) -> DataFrame:
    """Per exact holder name: the lowest holder_id and the seq that opened it."""
    return holders.groupBy(F.col("name").alias("holder")).agg(
        F.min_by(F.struct("holder_id", "open_seq"), "holder_id").alias("_h")
    ).select("holder", F.col("_h.holder_id").alias("holder_id"), F.col("_h.open_seq").alias("open_seq"))


def _contract_rows(adds: DataFrame) -> DataFrame:
    return adds.select(
        "holder_id",
        F.col("seq").alias("add_seq"),
        "contract_id",
        "order_id",
        F.coalesce(F.size("products"), F.lit(0)).cast("int").alias("products"),
    )


def add_contracts(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each add goes to the lowest-id holder of its exact name, whatever the
    seq order of opens and adds.  Returns (contracts, rejects)."""
    holders = holder_by_name(open_contract_holders(events))
    adds = events.where(F.col("op") == "add")
    joined = adds.join(holders, "holder", "left")
    accepted = _contract_rows(joined.where(F.col("holder_id").isNotNull()))
    rejects = joined.where(F.col("holder_id").isNull()).select(
        "seq", "op", "holder", "contract_id", F.lit("unknown holder").alias("reason")
    )
    return accepted, rejects


def cancel_contracts(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The j-th cancel of (holder, contract id) removes that holder's j-th
    added contract of that id; the rest are rejected.  Returns (contracts, rejects)."""
    contracts, _ = add_contracts(events)
    holders = holder_by_name(open_contract_holders(events))
    cancels = events.where(F.col("op") == "cancel").join(holders, "holder", "left")
    wc = Window.partitionBy("holder_id", "contract_id").orderBy("seq")
    numbered = cancels.where(F.col("holder_id").isNotNull()).withColumn("_j", F.row_number().over(wc))
    wa = Window.partitionBy("holder_id", "contract_id").orderBy("add_seq")
    ranked = contracts.withColumn("_rank", F.row_number().over(wa))
    hit = numbered.join(
        ranked.select("holder_id", "contract_id", "_rank", "add_seq"),
        (numbered["holder_id"] == ranked["holder_id"])
        & (numbered["contract_id"] == ranked["contract_id"])
        & (numbered["_j"] == ranked["_rank"]),
        "left",
    ).select(numbered["seq"], numbered["holder"], numbered["contract_id"], ranked["add_seq"])
    removed = hit.where(F.col("add_seq").isNotNull()).select("add_seq")
    remaining = contracts.join(removed, "add_seq", "left_anti").select(*CONTRACT_COLS)
    no_holder = cancels.where(F.col("holder_id").isNull()).select(
        "seq", "holder", "contract_id", F.lit("unknown holder").alias("reason")
    )
    not_held = hit.where(F.col("add_seq").isNull()).select(
        "seq", "holder", "contract_id", F.lit("contract not held").alias("reason")
    )
    return remaining, no_holder.unionByName(not_held)


def has_contract(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Probe (holder, contract id) of each cancel row against the added
    contracts (cancels not applied).  Returns (answers, rejects)."""
    contracts, _ = add_contracts(events)
    holders = holder_by_name(open_contract_holders(events))
    probes = events.where(F.col("op") == "cancel").join(holders, "holder", "left")
    held = contracts.select("holder_id", "contract_id").distinct().withColumn("_held", F.lit(True))
    known = probes.where(F.col("holder_id").isNotNull())
    answers = known.join(held, ["holder_id", "contract_id"], "left").select(
        "seq", "holder", "contract_id", F.coalesce(F.col("_held"), F.lit(False)).alias("held")
    )
    rejects = probes.where(F.col("holder_id").isNull()).select(
        "seq", "holder", "contract_id", F.lit("unknown holder").alias("reason")
    )
    return answers, rejects
