"""Structured Streaming jobs of the order service.

Each job reads the raw logs as file streams from their earliest record,
keeps its progress in a checkpoint, and writes to sinks that are either
append-only or replaced per micro-batch id, so a restart from the
checkpoint neither loses nor repeats rows.  The ``(spark, data_dir)`` forms
run a job to completion (available-now trigger) in a fresh folder under the
shared folder and return what it wrote; pass ``out_dir`` to resume a run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from orderflow import schemas as S
from orderflow.operators import rules, sessions, tables
from orderflow.operators.ledger import closing_wallets, opening_balances
from orderflow.operators.lookup import first_by_name
from orderflow.plans.outputs import read_if_exists
from orderflow.session import read_table, run_dir
from orderflow.sources import logs, sinks, views
from orderflow.streaming import stateful
from orderflow.streaming.sources import drain, log_stream, table_path, use_rocksdb_state


def _start(spark: SparkSession, job: str, out_dir: str | None) -> str:
    use_rocksdb_state(spark)
    return (out_dir or run_dir(spark, job)).rstrip("/")


def _run(stream: DataFrame, out: str, mode: str = "append") -> None:
    q = (
        stream.writeStream.format("parquet")
        .outputMode(mode)
        .option("path", f"{out}/data")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    drain(q)


def _run_batches(stream: DataFrame, out: str, handler, mode: str = "append") -> None:
    q = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(mode)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    drain(q)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this micro-batch's folder: a replayed batch overwrites itself."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _decoded_orders(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    """Decoded order records, one per (partition, offset) over the whole stream."""
    raw = log_stream(spark, source, max_files)
    return logs.decode_orders(raw).dropDuplicates(["partition", "offset"])


# ---------------------------------------------------------------- push queries


def push_query_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Every record of the declared orders view, appended once each."""
    out = _start(spark, "push_query_orders", out_dir)
    raw = log_stream(spark, table_path(data_dir, "order_log"), max_files).dropDuplicates(["partition", "offset"])
    _run(views.declared_orders(raw), out)
    return spark.read.parquet(f"{out}/data")


def push_query_verdicts(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Every record of the declared verdicts view, appended once each."""
    out = _start(spark, "push_query_verdicts", out_dir)
    raw = log_stream(spark, table_path(data_dir, "verdict_log"), max_files).dropDuplicates(["partition", "offset"])
    _run(views.declared_verdicts(raw), out)
    return spark.read.parquet(f"{out}/data")


# ------------------------------------------------------------------ rules


def rule_verdicts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Three verdicts per accepted CREATED record, judged against the static
    catalog and wallets, appended to a verdict log."""
    out = _start(spark, "rule_verdicts_stream", out_dir)
    orders = _decoded_orders(spark, table_path(data_dir, "order_log"), max_files).where(F.col("reject_reason").isNull())
    verdicts = rules.apply_rules(
        orders.drop("reject_reason", "_record_key"),
        read_table(spark, data_dir, "product_catalog"),
        read_table(spark, data_dir, "wallet_balances"),
    )
    _run(verdicts.select(*verdicts.columns, sinks.verdict_document().alias("value")), out)
    return spark.read.parquet(f"{out}/data").drop("verdict_id", "value")


# ---------------------------------------------------------- current tables


def current_orders_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Tables by key and by id, kept current per micro-batch.

    Each micro-batch appends its latest record per key and per id to a
    change log (replaced if the batch is replayed); the current tables are
    the last change per key / id in log order, whatever the batching.
    """
    out = _start(spark, "current_orders_stream", out_dir)
    raw = log_stream(spark, table_path(data_dir, "order_log"), max_files)
    cols = ["partition", "offset", "ts", "order_id", "state"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = logs.distinct_records(logs.decode_orders(batch))
        accepted = decoded.where(F.col("reject_reason").isNull()).persist()
        try:
            _write_batch(tables.latest_by_key(accepted, cols), f"{out}/by_key_changes", batch_id)
            _write_batch(tables.latest_by_id(accepted), f"{out}/by_id_changes", batch_id)
        finally:
            accepted.unpersist()

    _run_batches(raw, out, handle)
    return current_by_key(spark, out)


BY_KEY = ("key", ["partition", "offset", "ts", "order_id", "state"])
BY_ID = ("order_id", ["key", "partition", "offset", "ts", "state"])


def _snapshot_and_changes(spark: SparkSession, out: str, table: str) -> tuple[DataFrame | None, DataFrame]:
    """The newest compacted snapshot of a change log and the changes after it."""
    changes = spark.read.parquet(f"{out}/{table}_changes")
    snapshots = read_if_exists(spark, f"{out}/{table}_snapshot")
    if snapshots is None:
        return None, changes
    upto = snapshots.agg(F.max("upto_batch")).first()[0]
    snapshot = snapshots.where(F.col("upto_batch") == F.lit(upto)).drop("upto_batch")
    return snapshot, changes.where(F.col("batch_id") > F.lit(upto))


def _current(spark: SparkSession, out: str, table: str, spec: tuple[str, list[str]]) -> DataFrame:
    by, cols = spec
    snapshot, changes = _snapshot_and_changes(spark, out, table)
    rows = changes.select(by, *cols)
    if snapshot is not None:
        rows = snapshot.select(by, *cols).unionByName(rows)
    return tables.last_per(rows, by, cols)


def current_by_key(spark: SparkSession, out: str) -> DataFrame:
    """The current table by key of a current_orders_stream output folder."""
    return _current(spark, out, "by_key", BY_KEY)


def current_by_id(spark: SparkSession, out: str) -> DataFrame:
    """The current table by id of a current_orders_stream output folder."""
    return _current(spark, out, "by_id", BY_ID)


def compact_current_tables(spark: SparkSession, out: str) -> None:
    """Fold the change logs of a current_orders_stream folder into new
    snapshots, so that reads merge the snapshot with later changes only.

    Each snapshot is a new ``upto_batch=N`` folder, written completely before
    readers pick it up; nothing is deleted.
    """
    for table, spec in (("by_key", BY_KEY), ("by_id", BY_ID)):
        changes = spark.read.parquet(f"{out}/{table}_changes")
        upto = changes.agg(F.max("batch_id")).first()[0]
        if upto is None:
            continue
        merged = _current(spark, out, table, spec)
        merged.write.mode("overwrite").parquet(f"{out}/{table}_snapshot/upto_batch={upto}")


# ------------------------------------------------------ sessions & quorums


def _run_keyed_verdicts(spark: SparkSession, data_dir: str, out: str, max_files: int | None, found: Callable[[DataFrame, int], DataFrame]) -> None:
    """Append what ``found`` makes, per micro-batch, of all verdicts so far of the keys that have new ones, however late."""
    raw = log_stream(spark, table_path(data_dir, "verdict_log"), max_files, clustered=False)
    readable = F.when(F.col("reject_reason").isNull(), F.struct("partition", "offset", "ts", "pass"))
    held = logs.decode_verdicts(raw.where(F.col("key").isNotNull())).groupBy("key").agg(F.collect_set(readable).alias("held"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        verdicts = batch.select("key", F.inline("held")).dropDuplicates(["key", "partition", "offset"])
        _write_batch(found(verdicts, batch_id), f"{out}/data", batch_id)

    _run_batches(held, out, handle, "update")


def session_pass_counts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Passing verdicts per key and 5-minute session.  Open sessions count too: a
    key's sessions are written anew whenever it has new verdicts, however late."""
    out = _start(spark, "session_pass_counts_stream", out_dir)
    _run_keyed_verdicts(spark, data_dir, out, max_files, lambda verdicts, _: sessions.session_pass_counts(verdicts))
    return current_sessions(spark, out)


def current_sessions(spark: SparkSession, out: str) -> DataFrame:
    """Each key's sessions by its last micro-batch."""
    rows = spark.read.parquet(f"{out}/data").withColumn("last", F.max("batch_id").over(Window.partitionBy("key"))).where("batch_id = last")
    return rows.select("key", "session_start", "session_end", "verdicts", "passes")


def _run_quorums(spark: SparkSession, data_dir: str, out: str, max_files: int | None) -> DataFrame:
    """Append the quorums of sessions that hold none of an earlier micro-batch: late verdicts
    can move a session's third pass or join two sessions."""

    def new(verdicts: DataFrame, batch_id: int) -> DataFrame:
        quorums = sessions.verdict_quorums(verdicts)
        if batch_id and (before := read_if_exists(spark, f"{out}/data")) is not None:
            before = before.where(F.col("batch_id") < batch_id).select(F.col("key").alias("_key"), F.col("quorum_ts").alias("_at"))
            quorums = quorums.join(before, F.expr("key = _key and _at between session_start and session_end"), "left_anti")
        return quorums.select("key", "session_start", "quorum_ts", F.col("passes").alias("passes_at_quorum"))

    _run_keyed_verdicts(spark, data_dir, out, max_files, new)
    return spark.read.parquet(f"{out}/data").drop("batch_id")


def verdict_quorums_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Each session quorum, emitted in the micro-batch where its third pass arrives."""
    return _run_quorums(spark, data_dir, _start(spark, "verdict_quorums_stream", out_dir), max_files)


def validate_orders_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Quorums (written by the quorum stream) joined with the CREATED order
    stream within five minutes; VALIDATED orders are appended.

    Each key's orders and quorums are held together, so that either may come first, however late."""
    out = _start(spark, "validate_orders_stream", out_dir)
    found = _run_quorums(spark, data_dir, f"{out}/quorums", max_files)
    quorums = spark.readStream.schema(found.schema).parquet(f"{out}/quorums/data").select("key", F.struct("session_start", "quorum_ts").alias("quorum"))
    orders = logs.decode_orders(log_stream(spark, table_path(data_dir, "order_log"), max_files, clustered=False))
    created = F.col("reject_reason").isNull() & (F.col("state") == F.lit(S.CREATED))
    orders = orders.select("key", F.when(created, F.struct("partition", "offset", "ts", "order_id")).alias("order"))
    both = orders.unionByName(quorums, allowMissingColumns=True)
    held = both.groupBy("key").agg(F.collect_set("order").alias("orders"), F.collect_set("quorum").alias("quorums"))
    band = F.expr("ts BETWEEN quorum_ts - INTERVAL 5 MINUTES AND quorum_ts + INTERVAL 5 MINUTES")
    pair = ["key", "session_start", "quorum_ts", "partition", "offset"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        reached = batch.where(F.col("key").isNotNull() & (F.size("quorums") > 0))
        pairs = reached.select("key", "orders", F.inline("quorums")).select("key", "session_start", "quorum_ts", F.inline("orders"))
        pairs = pairs.where(band).dropDuplicates(pair)
        if batch_id and (before := read_if_exists(spark, f"{out}/validated/data")) is not None:
            pairs = pairs.join(before.where(F.col("batch_id") < batch_id).select(*pair), pair, "left_anti")
        _write_batch(pairs, f"{out}/validated/data", batch_id)

    _run_batches(held, f"{out}/validated", handle, "update")
    return spark.read.parquet(f"{out}/validated/data").select(
        "key",
        "session_start",
        "partition",
        "offset",
        "order_id",
        F.lit(S.VALIDATED).alias("state"),
        F.greatest("ts", "quorum_ts").alias("ts"),
    )


# ------------------------------------------------------------- the ledger

LEDGER_SCHEMA = "partition int, offset bigint, ts timestamp, user_name string, amount bigint, applied boolean, balance_after bigint"
RESERVE_SCHEMA = "partition int, offset bigint, product_name string, quantity bigint, accepted boolean, remaining bigint"


def wallet_debits_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Debits of VALIDATED records with each user's balance in checkpointed
    state; writes the ledger and, after draining, the closing balances."""
    out = _start(spark, "wallet_debits_stream", out_dir)
    wallets = read_table(spark, data_dir, "wallet_balances")
    validated = _decoded_orders(spark, table_path(data_dir, "order_log"), max_files).where(
        F.col("reject_reason").isNull() & (F.col("state") == F.lit(S.VALIDATED))
    )
    opening = opening_balances(wallets).select("user_name", "opening")
    rows = validated.join(opening, "user_name", "left").select(
        "partition",
        "offset",
        "ts",
        "user_name",
        "product_price",
        "quantity",
        F.coalesce("opening", F.lit(S.OPENING_BALANCE).cast("bigint")).alias("opening"),
    )
    ledger = rows.groupBy("user_name").applyInPandasWithState(
        stateful.debit_state, LEDGER_SCHEMA, "balance string", "append", GroupStateTimeout.NoTimeout
    )
    _run(ledger, out)
    result = spark.read.parquet(f"{out}/data")
    closing_wallets(wallets, result).write.mode("overwrite").parquet(f"{out}/closing_balances")
    return result.drop("ts")


def reserve_stock_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Reservations of VALIDATED records with remaining stock per product in
    checkpointed state."""
    out = _start(spark, "reserve_stock_stream", out_dir)
    stock = first_by_name(read_table(spark, data_dir, "product_catalog"), ["stock"]).select(
        F.col("name").alias("product_name"), "stock"
    )
    validated = _decoded_orders(spark, table_path(data_dir, "order_log"), max_files).where(
        F.col("reject_reason").isNull() & (F.col("state") == F.lit(S.VALIDATED))
    )
    rows = validated.join(stock, "product_name", "left").select(
        "partition", "offset", "ts", "product_name", "quantity", "stock"
    )
    res = rows.groupBy("product_name").applyInPandasWithState(
        stateful.reserve_state, RESERVE_SCHEMA, "remaining bigint", "append", GroupStateTimeout.NoTimeout
    )
    _run(res, out)
    return spark.read.parquet(f"{out}/data")


def order_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """The order service, continuously.

    One query judges and settles CREATED records one user at a time, with
    balances in checkpointed state, and per micro-batch writes the results,
    the three verdicts of each record and the VALIDATED / FINISHED
    transitions.  A second query over the same log keeps the current-table
    change logs and the quarantine.  Every per-batch output is replaced if
    its batch is replayed.
    """
    out = _start(spark, "order_stream", out_dir)
    catalog = read_table(spark, data_dir, "product_catalog")
    wallets = read_table(spark, data_dir, "wallet_balances")
    source = table_path(data_dir, "order_log")
    decoded = _decoded_orders(spark, source, max_files)
    created = decoded.where(F.col("reject_reason").isNull() & (F.col("state") == F.lit(S.CREATED)))
    judged = rules.with_balance(rules.with_stock(created, catalog), wallets).select(
        "partition",
        "offset",
        "key",
        "ts",
        "order_id",
        "user_name",
        "product_price",
        "quantity",
        "balance",
        rules.fraud_pass().alias("fraud_pass"),
        rules.inventory_pass().alias("inventory_pass"),
    )
    results = judged.groupBy("user_name").applyInPandasWithState(
        stateful.serial_state, stateful.SERIAL_SCHEMA, "balance bigint", "append", GroupStateTimeout.NoTimeout
    )

    def settle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _settle(batch, batch_id)
        finally:
            batch.unpersist()

    def _settle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out}/results", batch_id)
        verdicts = batch.select(
            "partition",
            "offset",
            "key",
            "ts",
            "order_id",
            F.inline(
                F.array(
                    F.struct(F.lit(0).alias("stage"), F.lit(S.FRAUD_RULE).alias("analysed_from"), F.col("fraud_pass").alias("pass")),
                    F.struct(F.lit(1).alias("stage"), F.lit(S.INVENTORY_RULE).alias("analysed_from"), F.col("inventory_pass").alias("pass")),
                    F.struct(F.lit(2).alias("stage"), F.lit(S.CREDIT_RULE).alias("analysed_from"), F.col("credit_pass").alias("pass")),
                )
            ),
        ).withColumn("verdict_id", rules.verdict_id(F.col("stage")))
        _write_batch(sinks.encode_verdicts(verdicts), f"{out}/verdict_log", batch_id)
        done = batch.where("finished")
        transitions = done.select(
            "key", "partition", "offset", "ts", "order_id", F.inline(
                F.array(
                    F.struct(F.lit(1).alias("stage"), F.lit(S.VALIDATED).alias("state")),
                    F.struct(F.lit(2).alias("stage"), F.lit(S.FINISHED).alias("state")),
                )
            )
        )
        _write_batch(transitions, f"{out}/transitions", batch_id)

    _run_batches(results, f"{out}/settle", settle)

    raw = log_stream(spark, source, max_files)

    def track(batch: DataFrame, batch_id: int) -> None:
        decoded_batch = logs.distinct_records(logs.decode_orders(batch)).persist()
        _write_batch(decoded_batch.where(F.col("reject_reason").isNotNull()), f"{out}/rejects", batch_id)
        accepted = decoded_batch.where(F.col("reject_reason").isNull()).withColumn("stage", F.lit(0))
        cols = ["partition", "offset", "stage", "ts", "order_id", "state"]
        order = ("partition", "offset", "stage")
        _write_batch(tables.last_per(accepted, "key", cols, order), f"{out}/by_key_changes", batch_id)
        id_cols = ["key", "partition", "offset", "stage", "ts", "state"]
        _write_batch(tables.last_per(accepted, "order_id", id_cols, order), f"{out}/by_id_changes", batch_id)
        decoded_batch.unpersist()

    _run_batches(raw, f"{out}/track", track)
    return spark.read.parquet(f"{out}/results").select(
        "partition", "offset", "key", "user_name", "credit_pass", "finished", "balance_after"
    )


def order_stream_tables(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """Current tables by key and by id of an order_stream output folder:
    input records and transitions, last per key / id in log order."""
    cols = ["key", "partition", "offset", "stage", "ts", "order_id", "state"]
    moves = spark.read.parquet(f"{out}/transitions").select(*cols)
    by_key = spark.read.parquet(f"{out}/by_key_changes").select(*cols).unionByName(moves)
    by_id = spark.read.parquet(f"{out}/by_id_changes").select(*cols).unionByName(moves)
    order = ("partition", "offset", "stage")
    return (
        tables.last_per(by_key, "key", ["partition", "offset", "stage", "order_id", "state"], order),
        tables.last_per(by_id, "order_id", ["key", "partition", "offset", "stage", "state"], order),
    )


def order_stream_closing_balances(spark: SparkSession, out: str) -> DataFrame:
    """Each user's balance after the last record the stream settled."""
    results = spark.read.parquet(f"{out}/results")
    return tables.last_per(results, "user_name", ["balance_after"], order=("batch_id", "ts", "partition", "offset"))


def current_order_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the order service over the log and return both current tables that it keeps: lookup names the table."""
    out = out_dir or run_dir(spark, "order_stream")
    order_stream(spark, data_dir, out)
    by_key, by_id = order_stream_tables(spark, out)
    columns = ["partition", "offset", "stage", "state"]
    keyed = by_key.select(F.lit("key").alias("lookup"), F.col("key").alias("lookup_value"), *columns)
    return keyed.unionByName(by_id.select(F.lit("id").alias("lookup"), F.col("order_id").cast("string").alias("lookup_value"), *columns))
