"""The order service as batch replays of its logs.

``order_replay`` runs the service's dataflow once over a whole orders log:

    CREATED records -> three rule verdicts -> sessions per key -> quorums
    -> VALIDATED rows (interval join) -> FINISHED rows and wallet debits
    -> current table per key

A live service's dataflow is cyclic (validated and finished orders are
written back to the log it reads); here the transitions are derived and
unioned with the input, each placed right after its source record: ``(partition, offset,
stage)`` with stage 0 input, 1 VALIDATED, 2 FINISHED, 3 FAILED.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow import schemas as S
from orderflow.functions.fold import guarded_fold
from orderflow.functions.keys import is_terminal
from orderflow.functions.prefix import running, time_chunk
from orderflow.operators import ledger, rules, sessions, tables, validation
from orderflow.plans import replays

STAGE_INPUT, STAGE_VALIDATED, STAGE_FINISHED, STAGE_FAILED = 0, 1, 2, 3
DEBIT_COLUMNS = ["partition", "offset", "stage", "ts", "order_id", "user_name", "product_price", "quantity"]


@dataclass
class Replay:
    """Outputs of one batch replay."""

    verdicts: DataFrame
    quorums: DataFrame
    validated: DataFrame
    finished: DataFrame
    ledger: DataFrame
    transitions: DataFrame
    current: DataFrame
    current_by_id: DataFrame
    failed: DataFrame | None = None


def _staged(df: DataFrame, stage: int, state: str | None = None) -> DataFrame:
    cols = [c for c in S.ORDER_COLUMNS if c != "state"]
    state_col = F.lit(state) if state is not None else F.col("state")
    return df.select("key", "partition", "offset", F.lit(stage).alias("stage"), "ts", state_col.alias("state"), *cols)


def _as_is(df: DataFrame, name: str) -> DataFrame:
    return df


def order_replay(
    accepted: DataFrame,
    catalog: DataFrame,
    wallets: DataFrame,
    failures: bool = False,
    n: int = 3,
    gap: str = sessions.GAP,
    within_seconds: int = 300,
    materialize: Callable[[DataFrame, str], DataFrame] = _as_is,
) -> Replay:
    """Replay accepted order records through rules, quorum, validation and settlement.

    Credit checks use opening balances only; every VALIDATED row (derived or
    read from the log) is finished and debited.  ``materialize(df, name)``
    may write an intermediate result and return it read back, so that the
    stages feeding several outputs are computed once.
    """
    verdicts = materialize(rules.apply_rules(accepted, catalog, wallets), "verdicts")
    quorums = sessions.verdict_quorums(verdicts, n=n, gap=gap)
    validated = materialize(validation.validate_orders(quorums, accepted, within_seconds), "validated")
    derived_validated = _staged(validated, STAGE_VALIDATED, S.VALIDATED)
    input_validated = _staged(accepted.where(F.col("state") == F.lit(S.VALIDATED)), STAGE_INPUT)
    to_finish = derived_validated.unionByName(input_validated)
    finished = to_finish.withColumn("stage", F.lit(STAGE_FINISHED)).withColumn("state", F.lit(S.FINISHED))
    debit = ledger.debit_ledger(to_finish.select(*DEBIT_COLUMNS), wallets)
    failed = _failures(verdicts, validated, accepted) if failures else None
    transitions = materialize(_transitions(to_finish.unionByName(failed) if failures else to_finish), "transitions")
    # A VALIDATED row is never the last of its record, as a FINISHED one follows it.
    unfinished = accepted.where(~F.col("state").eqNullSafe(S.VALIDATED))
    log = _staged(unfinished, STAGE_INPUT).unionByName(transitions.where(F.col("stage") != STAGE_VALIDATED))
    order = ("partition", "offset", "stage")
    current = tables.last_per(log, "key", ["partition", "offset", "stage", "order_id", "state"], order=order)
    # Ranges of ids are grouped where they are, and so come out in order without another shuffle.
    by_id = log.repartitionByRange("order_id")
    current_by_id = tables.last_per(by_id, "order_id", ["key", "partition", "offset", "stage", "state"], order=order)
    return Replay(verdicts, quorums, validated, finished, debit, transitions, current, current_by_id, failed)


def _transitions(moved: DataFrame) -> DataFrame:
    """The output orders log, in log order: VALIDATED rows, each followed by its FINISHED one, the FINISHED rows of input
    records, and FAILED rows.  An order is shuffled once, before its rows are told apart."""
    own = F.struct("stage", "state")
    finish = F.struct(F.lit(STAGE_FINISHED).alias("stage"), F.lit(S.FINISHED).alias("state"))
    moves = (
        F.when(F.col("stage") == STAGE_VALIDATED, F.array(own, finish))
        .when(F.col("stage") == STAGE_INPUT, F.array(finish))
        .otherwise(F.array(own))
    )
    placed = moved.repartitionByRange("partition", "offset")
    unfolded = placed.select(*[c for c in moved.columns if c not in ("stage", "state")], F.inline(moves))
    return unfolded.select(*moved.columns).sortWithinPartitions("partition", "offset", "stage")


def _failures(verdicts: DataFrame, validated: DataFrame, accepted: DataFrame) -> DataFrame:
    """FAILED rows for keys without a VALIDATED row: the first failing verdict
    in (ts, partition, offset, stage) order names the rule; the row is placed
    right after that verdict's source record."""
    validated_keys = validated.select("key").distinct()
    failing = verdicts.where(~F.col("pass")).join(validated_keys, "key", "left_anti")
    first = failing.groupBy("key").agg(
        F.min_by(F.struct("partition", "offset", "analysed_from"), F.struct("ts", "partition", "offset", "stage")).alias("_f")
    ).select("key", F.col("_f.partition").alias("partition"), F.col("_f.offset").alias("offset"), F.col("_f.analysed_from").alias("_rule"))
    src = accepted.drop("key")
    rows = first.join(src, ["partition", "offset"], "inner")
    cols = [c for c in S.ORDER_COLUMNS if c != "state"]
    return rows.select(
        "key",
        "partition",
        "offset",
        F.lit(STAGE_FAILED).alias("stage"),
        "ts",
        F.concat(F.lit(S.FAILED_PREFIX + ": "), F.col("_rule")).alias("state"),
        *cols,
    )


def submission_outcomes(accepted: DataFrame, current: DataFrame) -> DataFrame:
    """Per submitted (CREATED) record: its key's current state and whether it is terminal."""
    submitted = rules.created_orders(accepted).select("partition", "offset", "key")
    cur = current.select("key", F.col("state").alias("current_state"))
    joined = submitted.join(cur, "key", "left")
    outcome = F.when(F.coalesce(is_terminal("current_state"), F.lit(False)), F.lit("TERMINAL")).otherwise(F.lit("PENDING"))
    return joined.select("partition", "offset", "key", "current_state", outcome.alias("outcome"))


# -------------------------------------------------------- serial settlement

def settle_serially(events: DataFrame, chunk_seconds: int = 60) -> DataFrame:
    """Add each order's ``credit_pass``, ``finished``, ``before`` and ``balance_after``.

    ``events`` has user_name, ts, rank, partition, offset (its place among the user's events), opening, price, total (null
    if it does not fit 64 bits) and allowed.  An allowed order finishes if the balance covers its unit price, and takes
    its total; a credit is an allowed event with a null price and a negative total.
    """
    folded = guarded_fold(
        events,
        "user_name",
        ["ts", "rank", "partition", "offset"],
        chunk=time_chunk("ts", chunk_seconds),
        start=F.col("opening"),
        need=F.col("price"),
        take=F.when(F.col("allowed"), F.col("total")),
    )
    credit = (F.col("before") >= F.col("price")).alias("credit_pass")
    return folded.select("*", credit).withColumnsRenamed({"applied": "finished", "after": "balance_after"})


def order_replay_serial(accepted: DataFrame, catalog: DataFrame, wallets: DataFrame, chunk_seconds: int = 60) -> DataFrame:
    """Per user, one record at a time in (ts, partition, offset) order: each
    credit check sees the debits of the user's earlier finished records.
    """
    judged = rules.with_balance(rules.with_stock(rules.created_orders(accepted), catalog), wallets)
    events = judged.select(
        "partition",
        "offset",
        "key",
        "ts",
        F.lit(1).alias("rank"),
        "user_name",
        F.col("balance").alias("opening"),
        F.col("product_price").cast("bigint").alias("price"),
        rules.order_total().alias("total"),
        (rules.fraud_pass() & rules.inventory_pass()).alias("allowed"),
    )
    settled = settle_serially(events, chunk_seconds)
    return settled.select("partition", "offset", "key", "user_name", "credit_pass", "finished", "balance_after", F.col("total").alias("amount"))


def with_current_stock(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``stock``, that of the order's product at its time.

    ``history`` has name, ts (null: from the start), place (a number for its order in time) and stock.  At equal times,
    changes come before orders.  Both are one sequence per product, of which the last change so far is a running maximum.
    """
    early = F.lit("1970-01-01").cast("timestamp")
    change = F.struct(F.coalesce("place", F.lit(-1).cast("bigint")).alias("place"), "stock")
    changes = history.select(F.col("name").alias("product_name"), F.coalesce("ts", early).alias("ts"), F.lit(0).alias("_rank"), change.alias("_change"))
    sequence = orders.withColumn("_rank", F.lit(1)).unionByName(changes, allowMissingColumns=True)
    order = ["ts", "_rank", "_change.place", "partition", "offset"]
    known = running(sequence, ["product_name"], order, "_change", time_chunk("ts"), "_current", op="max")
    return known.where("_rank = 1").select(*orders.columns, F.col("_current.stock").alias("stock"))


def replay_live_tables(
    accepted: DataFrame, catalog: DataFrame, commands: DataFrame, wallets: DataFrame, credits: DataFrame, chunk_seconds: int = 60
) -> DataFrame:
    """CREATED orders judged by the stock and balance of their moment.

    Catalog commands (with a gapless ``place`` in time order as their seq, and ts) and credits (seq, ts, name, amount) take
    effect at their time, before orders of the same time.  Finished orders take their total from the balance; stock stays.
    Returns one row per order (``rank`` 2) and credit (``rank`` 1) with balance before it, amount and finished.
    """
    times = commands.select("seq", "ts")
    history = replays.stock_history(catalog, commands).join(times, "seq", "left").withColumnRenamed("seq", "place")
    created = rules.created_orders(accepted).select("partition", "offset", "key", "ts", "user_name", "product_name", "product_price", "quantity", "is_fraud")
    judged = with_current_stock(created, history).select(
        "partition",
        "offset",
        "key",
        "ts",
        F.lit(2).alias("rank"),
        "user_name",
        F.col("product_price").cast("bigint").alias("price"),
        rules.order_total().alias("total"),
        (rules.fraud_pass() & rules.inventory_pass()).alias("allowed"),
        "stock",
        rules.inventory_pass().alias("stock_pass"),
    )
    paid = credits.select(
        F.lit(0).alias("partition"),
        F.col("seq").alias("offset"),
        "ts",
        F.lit(1).alias("rank"),
        F.col("name").alias("user_name"),
        F.try_subtract(F.lit(0).cast("bigint"), "amount").alias("total"),
        F.lit(True).alias("allowed"),
    )
    events = rules.with_balance(judged.unionByName(paid, allowMissingColumns=True), wallets).withColumnRenamed("balance", "opening")
    return settle_serially(events, chunk_seconds).withColumnRenamed("before", "balance")
