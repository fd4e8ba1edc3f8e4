"""Runnable jobs: each reads the service's tables from a folder and returns
its result as a DataFrame.

Every job has the signature ``job(spark, data_dir, ...)``.  ``data_dir``
holds one Parquet file or folder per table (``order_log``, ``verdict_log``,
``product_catalog``, ``user_profiles``, ``wallet_balances``,
``wallet_credits``, ``product_commands``, ``user_commands``,
``contract_events``, ``rider_locations``, ``api_requests``).  Jobs that
write tables take ``out_dir``, where a rerun replaces their earlier output; by
default each run writes a new folder under the cluster's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow import schemas as S
from orderflow.functions.keys import order_key as order_key_expr
from orderflow.functions.keys import utc_day
from orderflow.functions.prefix import dense_number
from orderflow.operators import audit, catalog, ledger, lookups, rules, sessions, tables, validation
from orderflow.plans import pipeline, replays
from orderflow.plans.outputs import append_new, read_if_exists
from orderflow.session import read_table, run_dir, write_table
from orderflow.sources import entities, logs, sinks, versions, views


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """The job's output folder: ``out_dir``, or a fresh folder under the shared
    folder, so that no run touches the results of an earlier one."""
    return out_dir.rstrip("/") if out_dir else run_dir(spark, job)


def _write_ingested(ingested: DataFrame, out: str) -> DataFrame:
    """Write an ingested log in one pass as two tables: ``status=accepted``
    (the typed records) and ``status=rejected`` (the quarantine, with reasons).
    Returns every record, read back."""
    status = F.when(F.col("reject_reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    written = write_table(ingested.withColumn("status", status), f"{out}/ingested", partition_by=["status"])
    return written.select(*ingested.columns)


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.accepted_orders(read_table(spark, data_dir, "order_log"))


def _verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.keyed_verdicts(read_table(spark, data_dir, "verdict_log"))


# ------------------------------------------------------------------ ingest


def ingest_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None, default_user_name: str = S.DEFAULT_USER_NAME) -> DataFrame:
    """Decode the orders log; write accepted orders and a quarantine table."""
    out = _out(spark, out_dir, "ingest_orders")
    ingested = logs.ingest_orders(read_table(spark, data_dir, "order_log"), default_user_name)
    return _write_ingested(ingested, out)


def ingest_verdicts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the verdicts log; write accepted verdicts and a quarantine table."""
    out = _out(spark, out_dir, "ingest_verdicts")
    return _write_ingested(logs.ingest_verdicts(read_table(spark, data_dir, "verdict_log")), out)


def order_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived message key of every accepted order next to its record key."""
    decoded = logs.distinct_records(logs.decode_orders(read_table(spark, data_dir, "order_log")))
    ok = decoded.where(F.col("reject_reason").isNull())
    derived = order_key_expr()
    return ok.select(
        "partition",
        "offset",
        derived.alias("order_key"),
        F.col("_record_key").alias("record_key"),
        F.coalesce(derived == F.col("_record_key"), F.lit(False)).alias("matches"),
    )


def filter_by_state(spark: SparkSession, data_dir: str, state: str = S.CREATED) -> DataFrame:
    """Accepted order records whose state equals ``state`` exactly."""
    return _accepted(spark, data_dir).where(logs.is_state(state)).select(
        "partition", "offset", "key", "ts", "order_id", "state"
    )


# ------------------------------------------------------------------- rules


def _side(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "product_catalog"), read_table(spark, data_dir, "wallet_balances")


def fraud_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.fraud_verdicts(_accepted(spark, data_dir))


def inventory_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.inventory_verdicts(_accepted(spark, data_dir), read_table(spark, data_dir, "product_catalog"))


def credit_verdicts(spark: SparkSession, data_dir: str, basis: str = "unit") -> DataFrame:
    return rules.credit_verdicts(_accepted(spark, data_dir), read_table(spark, data_dir, "wallet_balances"), basis)


def credit_verdicts_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit_verdicts(spark, data_dir, basis="total")


def apply_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All three verdicts of every CREATED record; written to a verdict log."""
    return _log_verdicts(spark, data_dir, _out(spark, out_dir, "apply_rules"), rules.service_rules())


def apply_named_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, named: Sequence[tuple[str, Column]] | None = None
) -> DataFrame:
    """The verdicts of any rules on every CREATED record; written to a verdict log.

    ``named`` lists rules as in :func:`rules.apply_named_rules`; by default the service's three rules and the contracts
    rule, which asks that the balance covers the unit price.
    """
    if named is None:
        named = [*rules.service_rules(), (S.CONTRACTS_RULE, rules.credit_pass())]
    return _log_verdicts(spark, data_dir, _out(spark, out_dir, "apply_named_rules"), named)


def _log_verdicts(spark: SparkSession, data_dir: str, out: str, named: Sequence[tuple[str, Column]]) -> DataFrame:
    products, wallets = _side(spark, data_dir)
    verdicts = rules.apply_named_rules(_accepted(spark, data_dir), products, wallets, named)
    written = write_table(verdicts, f"{out}/verdicts")
    messages = sinks.encode_verdicts(written, ("stage", "analysed_from"))
    append_new(messages, f"{out}/verdict_log", ["src_partition", "src_offset", "analysed_from"])
    return written.drop("verdict_id")


def finish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record exactly VALIDATED, as FINISHED."""
    validated = _accepted(spark, data_dir).where(logs.is_state(S.VALIDATED))
    return validated.select(
        "partition", "offset", "key", "ts", "order_id", "quantity", F.lit(S.FINISHED).alias("state")
    )


def rule_verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts per rule, UTC day and outcome, with distinct keys."""
    v = logs.accepted_verdicts(read_table(spark, data_dir, "verdict_log"))
    return v.groupBy("analysed_from", utc_day("ts").alias("day"), "pass").agg(
        F.count(F.lit(1)).alias("verdicts"), F.count_distinct("key").alias("orders")
    )


# ------------------------------------------------------ sessions & quorums


def session_pass_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_pass_counts(_verdicts(spark, data_dir))


def verdict_quorums(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.verdict_quorums(_verdicts(spark, data_dir))


def quorum_by_distinct_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.quorum_by_distinct_rules(_verdicts(spark, data_dir))


def verdicts_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.verdicts_complete(_verdicts(spark, data_dir))


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    quorums = sessions.verdict_quorums(_verdicts(spark, data_dir))
    return validation.validate_orders(quorums, _accepted(spark, data_dir))


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _validated(spark, data_dir).select("key", "session_start", "partition", "offset", "order_id", "state", "ts")


def validate_from_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The validation service: quarantine both logs, validate, and append the
    VALIDATED orders to the orders log, once per row even when rerun."""
    out = _out(spark, out_dir, "validate_from_logs")
    order_raw, verdict_raw = read_table(spark, data_dir, "order_log"), read_table(spark, data_dir, "verdict_log")
    write_table(logs.ingest_orders(order_raw).where(F.col("reject_reason").isNotNull()), f"{out}/order_rejects")
    write_table(logs.ingest_verdicts(verdict_raw).where(F.col("reject_reason").isNotNull()), f"{out}/verdict_rejects")
    quorums = sessions.verdict_quorums(logs.keyed_verdicts(verdict_raw))
    validated = write_table(validation.validate_orders(quorums, logs.accepted_orders(order_raw)), f"{out}/validated")
    messages = sinks.encode_orders(validated.withColumn("_key", F.col("key")), ("session_start", "_key")).withColumn("key", F.col("_key")).drop("_key")
    append_new(messages, f"{out}/orders_log", ["src_partition", "src_offset", "session_start"])
    return validated.select("key", "session_start", "partition", "offset", "order_id", "state", "ts")


def fail_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    failed = validation.fail_orders(_verdicts(spark, data_dir), _accepted(spark, data_dir))
    return failed.drop("v_ts")


def first_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    failed = validation.fail_orders(_verdicts(spark, data_dir), _accepted(spark, data_dir))
    return validation.first_failure(failed).drop("analysis")


def attach_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.attach_verdicts(_verdicts(spark, data_dir), _accepted(spark, data_dir))


def explain_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Why the logged verdicts did or didn't validate each submitted order; unreadable records of both logs are quarantined."""
    out = _out(spark, out_dir, "explain_validation")
    orders, _ = logs.split_rejects(ingest_orders(spark, data_dir, f"{out}/orders"))
    verdicts, _ = logs.split_rejects(ingest_verdicts(spark, data_dir, f"{out}/verdicts"))
    return validation.explain_validation(verdicts, orders)


# ------------------------------------------------------------ order tables


def latest_by_key(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current table by key, written."""
    out = _out(spark, out_dir, "latest_by_key")
    return write_table(tables.latest_by_key(_accepted(spark, data_dir)), f"{out}/by_key")


def latest_by_id(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current table by id, written range-partitioned and sorted by id so
    Parquet statistics skip row groups on id lookups."""
    out = _out(spark, out_dir, "latest_by_id")
    table = tables.latest_by_id(_accepted(spark, data_dir))
    return write_table(table.repartitionByRange("order_id").sortWithinPartitions("order_id"), f"{out}/by_id")


def furthest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.furthest_state(_accepted(spark, data_dir))


def all_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.all_orders(_accepted(spark, data_dir))


def current_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.current_state_counts(_accepted(spark, data_dir))


def terminal_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.terminal_orders(_accepted(spark, data_dir))


def rekey_by_id(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The accepted orders re-keyed by id; the written log is clustered by id
    and keeps each id's records in log order."""
    out = _out(spark, out_dir, "rekey_by_id")
    rekeyed = tables.rekey_by_id(_accepted(spark, data_dir))
    ordered = rekeyed.repartition("id_key").sortWithinPartitions("id_key", "src_partition", "src_offset")
    written = write_table(ordered, f"{out}/orders_by_id")
    return written.select("id_key", "src_partition", "src_offset", "ts", "composite_key", "state")


def order_table_service(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine, then write the tables by key and by id; return both as lookup rows."""
    out = _out(spark, out_dir, "order_table_service")
    ingested = logs.ingest_orders(read_table(spark, data_dir, "order_log"))
    written = write_table(ingested, f"{out}/ingested")
    ok, bad = logs.split_rejects(written)
    write_table(bad, f"{out}/rejects")
    by_key = write_table(tables.latest_by_key(ok), f"{out}/by_key")
    by_id = write_table(
        tables.latest_by_id(ok).repartitionByRange("order_id").sortWithinPartitions("order_id"), f"{out}/by_id"
    )
    k = by_key.select(F.lit("key").alias("lookup"), F.col("key").alias("lookup_value"), "partition", "offset", "state")
    i = by_id.select(F.lit("id").alias("lookup"), F.col("order_id").cast("string").alias("lookup_value"), "partition", "offset", "state")
    return k.unionByName(i)


def compact_order_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the newer half of each log partition into the snapshot of current orders.

    The snapshot is built from the older half only where ``out_dir`` has none yet. Readers of ``versions.current`` see the
    whole snapshot before or after the upsert.
    """
    out = _out(spark, out_dir, "compact_order_snapshot")
    accepted = _accepted(spark, data_dir)
    last = accepted.groupBy("partition").agg(F.max("offset").alias("_max"))
    marked = accepted.join(last, "partition").withColumn("_old", F.col("offset") * 2 < F.col("_max"))
    cols = ["partition", "offset", "state"]
    snapshot = versions.current(spark, f"{out}/snapshot")
    if snapshot is None:
        snapshot = versions.publish(tables.latest_by_key(marked.where("_old"), cols), f"{out}/snapshot")
    return versions.publish(tables.merge_snapshot(snapshot, marked.where("not _old"), cols), f"{out}/snapshot")


# ------------------------------------------------------------------- audits


def dedupe_order_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "dedupe_order_log")
    written = write_table(audit.dedupe_log(read_table(spark, data_dir, "order_log")), f"{out}/log")
    return written.drop("value")


def dedupe_verdicts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "dedupe_verdicts")
    written = write_table(audit.dedupe_log(read_table(spark, data_dir, "verdict_log")), f"{out}/log")
    return written.drop("value")


def log_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.offset_audit(read_table(spark, data_dir, "order_log"), "order_log").unionByName(
        audit.offset_audit(read_table(spark, data_dir, "verdict_log"), "verdict_log")
    )


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.late_records(read_table(spark, data_dir, "order_log"), "order_log").unionByName(
        audit.late_records(read_table(spark, data_dir, "verdict_log"), "verdict_log")
    )


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    order_raw, verdict_raw = read_table(spark, data_dir, "order_log"), read_table(spark, data_dir, "verdict_log")
    orders = logs.distinct_records(logs.decode_orders(order_raw))
    verdicts = logs.ingest_verdicts(verdict_raw).withColumn("_record_key", F.col("key"))
    return audit.quality_row(orders, audit.late_records(order_raw, "order_log"), "order_log", True).unionByName(
        audit.quality_row(verdicts, audit.late_records(verdict_raw, "verdict_log"), "verdict_log", False)
    )


# ------------------------------------------------------------------ lookups


def verdict_log_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logged verdicts compared with those the rules give; unreadable records of both logs are quarantined."""
    out = _out(spark, out_dir, "verdict_log_audit")
    orders, _ = logs.split_rejects(ingest_orders(spark, data_dir, f"{out}/orders"))
    verdicts, _ = logs.split_rejects(ingest_verdicts(spark, data_dir, f"{out}/verdicts"))
    return audit.verdict_log_audit(rules.apply_rules(orders, *_side(spark, data_dir)), verdicts.where("key is not null"))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_requests")


def order_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.order_by_id(_requests(spark, data_dir), tables.latest_by_id(_accepted(spark, data_dir)))


def orders_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.orders_by_ids(_requests(spark, data_dir), tables.latest_by_id(_accepted(spark, data_dir)))


def _current_full(accepted: DataFrame) -> DataFrame:
    return tables.latest_by_key(accepted, ["partition", "offset", *tables.PAYLOAD])


def orders_by_user_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.orders_by_user_product(_requests(spark, data_dir), _current_full(_accepted(spark, data_dir)))


def answer_api_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the request log against the current tables, written once."""
    out = _out(spark, out_dir, "answer_api_requests")
    narrow = _accepted(spark, data_dir).select("key", "partition", "offset", "ts", *tables.PAYLOAD)
    accepted = write_table(narrow, f"{out}/accepted")
    current = write_table(_current_full(accepted), f"{out}/by_key")
    by_id = write_table(tables.latest_by_id(accepted), f"{out}/by_id")
    return lookups.answer_requests(_requests(spark, data_dir), by_id, current, current.select(*tables.PAYLOAD).distinct())


# -------------------------------------------------------------- the ledger

DEBIT_INPUT = ["partition", "offset", "ts", "user_name", "product_price", "quantity"]


def debit_wallets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ledger of every exactly-VALIDATED record; closing balances written."""
    return _debit_wallets(_accepted(spark, data_dir), read_table(spark, data_dir, "wallet_balances"), _out(spark, out_dir, "debit_wallets"))


def _debit_wallets(accepted: DataFrame, wallets: DataFrame, out: str) -> DataFrame:
    # The ledger reads its input twice (rows and per-chunk totals), so the
    # decoded records it needs are written once first.
    validated = accepted.where(logs.is_state(S.VALIDATED))
    validated = write_table(validated.select(*DEBIT_INPUT), f"{out}/validated")
    led = write_table(ledger.debit_ledger(validated, wallets), f"{out}/ledger")
    write_table(ledger.closing_wallets(wallets, led), f"{out}/wallets")
    return led.select("partition", "offset", "user_name", "amount", "applied", "balance_after")


def wallet_reconciliation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Opening minus debited against the written closing balance, per user."""
    out = _out(spark, out_dir, "wallet_reconciliation")
    debit_wallets(spark, data_dir, out)
    wallets = read_table(spark, data_dir, "wallet_balances")
    led = spark.read.parquet(f"{out}/ledger")
    closing = spark.read.parquet(f"{out}/wallets")
    return ledger.reconcile(led, wallets, closing)


def settle_validated_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Finish and debit every VALIDATED row of the validation service; append
    FINISHED records to the orders log once; write closing balances."""
    out = _out(spark, out_dir, "settle_validated_orders")
    wallets = read_table(spark, data_dir, "wallet_balances")
    validated = write_table(_validated(spark, data_dir), f"{out}/validated")
    led = ledger.debit_ledger(validated, wallets, order=("ts", "partition", "offset", "session_start"))
    led = write_table(led.withColumn("state", F.lit(S.FINISHED)), f"{out}/ledger")
    write_table(ledger.closing_wallets(wallets, led), f"{out}/wallets")
    messages = sinks.encode_orders(led, ("session_start",))
    append_new(messages, f"{out}/orders_log", ["src_partition", "src_offset", "session_start"])
    return led.select("key", "session_start", "partition", "offset", "state", "amount", "applied", "balance_after")


def reserve_stock(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ordered stock reservation per product; the updated stock is written."""
    out = _out(spark, out_dir, "reserve_stock")
    products = read_table(spark, data_dir, "product_catalog")
    validated = _accepted(spark, data_dir).where(logs.is_state(S.VALIDATED))
    validated = write_table(validated.select(*DEBIT_INPUT, "product_name"), f"{out}/validated")
    res = write_table(ledger.reserve_stock(validated, products), f"{out}/reservations")
    write_table(ledger.closing_stock(products, res), f"{out}/catalog")
    return res


def reserve_stock_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The product catalog as written after reserving stock."""
    out = _out(spark, out_dir, "reserve_stock_catalog")
    reserve_stock(spark, data_dir, out)
    return spark.read.parquet(f"{out}/catalog").select("pos", "id", "name", "price", "stock")


def wallet_closing_balances(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The closing wallet tables of the debit job and of both replays; new wallets have no wallet_id here.

    All three jobs work on the orders that the batch replay ingests, so that the log is decoded once."""
    out = _out(spark, out_dir, "wallet_closing_balances")
    products, wallets = _side(spark, data_dir)
    last = wallets.agg(F.coalesce(F.max("id"), F.lit(-1))).first()[0]
    order_replay_batch(spark, data_dir, f"{out}/order_replay_batch")
    accepted = spark.read.parquet(f"{out}/order_replay_batch/ingested/status=accepted").drop("reject_reason")
    _debit_wallets(accepted, wallets, f"{out}/debit_wallets")
    _replay_serially(accepted, products, wallets, f"{out}/order_replay_serial")

    def closing(job: str) -> DataFrame:
        table = spark.read.parquet(f"{out}/{job}/wallets")
        return table.select(F.lit(job).alias("job"), F.when(F.col("id") <= last, F.col("id")).alias("wallet_id"), "name", "balance")

    return closing("debit_wallets").unionByName(closing("order_replay_batch")).unionByName(closing("order_replay_serial"))


def order_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stays of each order key in a state, in log order."""
    return tables.state_history(_accepted(spark, data_dir))


def open_wallets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "open_wallets")
    table = ledger.open_wallets(read_table(spark, data_dir, "wallet_balances"), read_table(spark, data_dir, "user_profiles"))
    return write_table(table, f"{out}/wallets")


def credit_wallets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "credit_wallets")
    table = ledger.credit_wallets(read_table(spark, data_dir, "wallet_balances"), read_table(spark, data_dir, "wallet_credits"))
    return write_table(table, f"{out}/wallets")


# ---------------------------------------------------------------- replays


def run_order_replay(spark: SparkSession, input_dir: str, output_dir: str, failures: bool = False) -> pipeline.Replay:
    """The batch order service: read ``input_dir``, write every output under
    ``output_dir`` (replacing an earlier run) and return the written tables.

    Outputs: ingested/status=accepted and ingested/status=rejected (the
    quarantine), verdict_log/, orders_log/ (VALIDATED, FINISHED and, with
    ``failures``, FAILED messages, each with its JSON ``value``), by_key/,
    by_id/, ledger/, wallets/ (closing balances).
    """
    out = output_dir.rstrip("/")
    raw = read_table(spark, input_dir, "order_log")
    products, wallets = _side(spark, input_dir)
    ingested = _write_ingested(logs.ingest_whole_orders(raw), out)
    accepted = ingested.where(F.col("reject_reason").isNull()).drop("reject_reason")

    def materialize(df: DataFrame, name: str) -> DataFrame:
        # The verdicts and the transitions are written once, as the verdict log
        # and the output orders log: typed columns beside the JSON message.
        if name == "verdicts":
            logged = df.withColumn("value", sinks.verdict_document()).drop("verdict_id")
            return write_table(logged, f"{out}/verdict_log").drop("value").withColumn("verdict_id", rules.verdict_id(F.col("stage")))
        if name == "transitions":
            logged = df.withColumn("value", sinks.order_document()).withColumn("message_key", order_key_expr())
            return write_table(logged, f"{out}/orders_log").drop("value", "message_key")
        return write_table(df, f"{out}/_stage/{name}")

    r = pipeline.order_replay(accepted, products, wallets, failures=failures, materialize=materialize)
    r.current = write_table(r.current, f"{out}/by_key")
    r.current_by_id = write_table(r.current_by_id.sortWithinPartitions("order_id"), f"{out}/by_id")
    r.ledger = write_table(r.ledger, f"{out}/ledger")
    # A credit check or a debit opens a wallet for a user without one.
    checked = accepted.where(F.col("state").isin(S.CREATED, S.VALIDATED)).select("user_name", F.lit(False).alias("applied"), F.lit(0).cast("bigint").alias("amount"))
    write_table(ledger.closing_wallets(wallets, r.ledger.select("user_name", "applied", "amount").unionByName(checked.distinct())), f"{out}/wallets")
    return r


def order_replay_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    r = run_order_replay(spark, data_dir, _out(spark, out_dir, "order_replay_batch"))
    return r.current.select("key", "partition", "offset", "stage", "order_id", "state")


def order_replay_with_failures(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    r = run_order_replay(spark, data_dir, _out(spark, out_dir, "order_replay_with_failures"), failures=True)
    return r.current.select("key", "order_id", "state")


def submission_outcomes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "submission_outcomes")
    r = run_order_replay(spark, data_dir, out)
    accepted = spark.read.parquet(f"{out}/ingested/status=accepted")
    return pipeline.submission_outcomes(accepted, r.current)


def order_replay_serial(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Serial settlement per user; writes verdicts, transitions and closing balances."""
    out = _out(spark, out_dir, "order_replay_serial")
    products, wallets = _side(spark, data_dir)
    ingested = logs.ingest_whole_orders(read_table(spark, data_dir, "order_log"))
    accepted = _write_ingested(ingested, out).where(F.col("reject_reason").isNull()).drop("reject_reason")
    return _replay_serially(accepted, products, wallets, out)


def _replay_serially(accepted: DataFrame, products: DataFrame, wallets: DataFrame, out: str) -> DataFrame:
    result = write_table(pipeline.order_replay_serial(accepted, products, wallets), f"{out}/results")
    # The credit verdicts are the fold's own: it judges by the balance of the moment.
    verdicts = rules.apply_rules(accepted, products, wallets).join(result.select("partition", "offset", "credit_pass"), ["partition", "offset"])
    own = F.when(F.col("analysed_from") == S.CREDIT_RULE, F.col("credit_pass")).otherwise(F.col("pass"))
    write_table(sinks.encode_verdicts(verdicts.withColumn("pass", own)), f"{out}/verdict_log")
    done = accepted.join(result.where("finished").select("partition", "offset"), ["partition", "offset"], "left_semi")
    finished = done.withColumn("state", F.lit(S.FINISHED))
    validated = done.withColumn("state", F.lit(S.VALIDATED))
    write_table(sinks.encode_orders(validated.unionByName(finished)), f"{out}/orders_log")
    write_table(ledger.closing_wallets(wallets, result.withColumnRenamed("finished", "applied")), f"{out}/wallets")
    return result.drop("amount")


def order_replay_live_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders, wallet credits and catalog commands in time order, so that each order meets the stock and balance of its moment.

    Writes the ingested log with its quarantine, the final catalog, rejected commands, and closing wallets."""
    out = _out(spark, out_dir, "order_replay_live_tables")
    products, wallets = _side(spark, data_dir)
    ingested = _write_ingested(logs.ingest_whole_orders(read_table(spark, data_dir, "order_log")), out)
    commands = read_table(spark, data_dir, "product_commands").withColumn("_us", F.unix_micros("ts"))
    minute = 60_000_000
    placed = write_table(dense_number(commands, "_us", "place", chunk_size=minute, tiebreak=["seq"]).drop("_us"), f"{out}/commands")
    timed = placed.withColumn("seq", F.col("place")).drop("place")
    table, rejects = replays.apply_product_commands(products, timed)
    write_table(table, f"{out}/catalog")
    own = placed.select("place", F.col("seq").alias("_seq"))
    write_table(rejects.join(own, rejects["seq"] == own["place"]).select(F.col("_seq").alias("seq"), "op", "name", "reason"), f"{out}/rejected_commands")
    accepted = ingested.where(F.col("reject_reason").isNull())
    credits = read_table(spark, data_dir, "wallet_credits")
    events = write_table(pipeline.replay_live_tables(accepted, products, timed, wallets, credits), f"{out}/events")
    moves = events.select("user_name", F.col("finished").alias("applied"), F.col("total").alias("amount"))
    write_table(ledger.closing_wallets(wallets, moves), f"{out}/wallets")
    return events.where("rank = 2").select("partition", "offset", "key", "stock", "balance", "stock_pass", "credit_pass", "finished")


# -------------------------------------------------------- catalog & users


def _cat(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "product_catalog"), read_table(spark, data_dir, "product_commands")


def add_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "add_products")
    return write_table(catalog.add_products(*_cat(spark, data_dir)), f"{out}/catalog")


def restock_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "restock_products")
    table, rejects = catalog.restock_products(*_cat(spark, data_dir))
    write_table(rejects, f"{out}/rejects")
    return write_table(table, f"{out}/catalog")


def remove_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "remove_products")
    return write_table(catalog.remove_products(*_cat(spark, data_dir)), f"{out}/catalog")


def reprice_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "reprice_products")
    table, rejects = catalog.reprice_products(*_cat(spark, data_dir))
    write_table(rejects, f"{out}/rejects")
    return write_table(table, f"{out}/catalog")


def apply_product_commands(spark: SparkSession, data_dir: str, out_dir: str | None = None, resume: bool = False) -> DataFrame:
    """Replay the catalog command log; write the catalog, the rejects and the
    progress (last applied seq, largest pos ever held).  With ``resume`` and
    an earlier run in ``out_dir``, only the commands after the last applied
    seq are applied, to the catalog that run wrote."""
    out = _out(spark, out_dir, "apply_product_commands")
    initial, commands = _cat(spark, data_dir)
    progress = read_if_exists(spark, f"{out}/progress") if resume else None
    version, last_seq, max_pos = 0, None, None
    if progress is not None:
        last = progress.orderBy(F.col("version").desc()).first()
        version, last_seq, max_pos = last["version"] + 1, last["last_seq"], last["max_pos"]
        initial = spark.read.parquet(f"{out}/catalog/version={last['version']}")
        commands = commands.where(F.col("seq") > F.lit(last_seq))
    table, rejects = replays.apply_product_commands(initial, commands, max_pos=max_pos)
    written = write_table(table, f"{out}/catalog/version={version}")
    mode = "append" if progress is not None else "overwrite"
    rejects.write.mode(mode).parquet(f"{out}/rejects")
    new_last = commands.agg(F.max("seq")).first()[0]
    adds = commands.where((F.col("op") == "add") & F.col("price").isNotNull() & F.col("quantity").isNotNull()).count()
    base = max_pos if max_pos is not None else initial.agg(F.coalesce(F.max("pos"), F.lit(-1))).first()[0]
    pos_ever = base + adds
    spark.createDataFrame(
        [(version, new_last if new_last is not None else (last_seq if last_seq is not None else -1), pos_ever)],
        "version int, last_seq bigint, max_pos bigint",
    ).write.mode(mode).parquet(f"{out}/progress")
    return written


def _users(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "user_profiles"), read_table(spark, data_dir, "user_commands")


def add_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "add_users")
    return write_table(catalog.add_users(*_users(spark, data_dir)), f"{out}/users")


def delete_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "delete_users")
    table, outcomes = catalog.delete_users(*_users(spark, data_dir))
    write_table(table, f"{out}/users")
    return write_table(outcomes, f"{out}/outcomes")


def apply_user_commands(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "apply_user_commands")
    table, outcomes = replays.apply_user_commands(*_users(spark, data_dir))
    write_table(outcomes, f"{out}/outcomes")
    return write_table(table, f"{out}/users")


def _contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contract_events")


def open_contract_holders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "open_contract_holders")
    return write_table(catalog.open_contract_holders(_contracts(spark, data_dir)), f"{out}/holders")


def add_contracts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "add_contracts")
    table, rejects = catalog.add_contracts(_contracts(spark, data_dir))
    write_table(rejects, f"{out}/rejects")
    return write_table(table, f"{out}/contracts")


def cancel_contracts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "cancel_contracts")
    table, rejects = catalog.cancel_contracts(_contracts(spark, data_dir))
    write_table(rejects, f"{out}/rejects")
    return write_table(table, f"{out}/contracts")


def replay_contract_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "replay_contract_events")
    holders, table, rejects = replays.replay_contract_events(_contracts(spark, data_dir))
    write_table(holders, f"{out}/holders")
    write_table(rejects, f"{out}/rejects")
    return write_table(table, f"{out}/contracts")


def has_contract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "has_contract")
    answers, rejects = catalog.has_contract(_contracts(spark, data_dir))
    write_table(rejects, f"{out}/rejects")
    return answers


# ---------------------------------------------------------- sources & sinks


def append_orders(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Append the accepted orders, re-encoded, to an orders log folder; returns
    this call's appended rows."""
    target = log_dir or run_dir(spark, "append_orders")
    messages = sinks.encode_orders(_accepted(spark, data_dir))
    messages = messages.repartitionByRange("src_partition", "src_offset").sortWithinPartitions("src_partition", "src_offset")
    batch = write_table(messages, f"{target}.batch")
    sinks.append_messages(batch, target)
    return batch


def append_verdicts(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    target = log_dir or run_dir(spark, "append_verdicts")
    messages = sinks.encode_verdicts(logs.accepted_verdicts(read_table(spark, data_dir, "verdict_log")))
    batch = write_table(messages, f"{target}.batch")
    sinks.append_messages(batch, target)
    return batch


def entity_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.export_entities(read_table(spark, data_dir, "user_profiles"), read_table(spark, data_dir, "product_catalog"))


def entity_json_load(spark: SparkSession, data_dir: str, default_user_name: str = S.DEFAULT_USER_NAME) -> DataFrame:
    docs = entity_json_export(spark, data_dir)
    return entities.load_entities(docs, default_user_name).drop("reject_reason")


def payment_method_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every user's payment methods as JSON documents, written, and the rows loaded from them."""
    out = _out(spark, out_dir, "payment_method_documents")
    documents = entities.export_payment_methods(read_table(spark, data_dir, "user_profiles"))
    return entities.load_payment_methods(write_table(documents, f"{out}/documents")).drop("reject_reason")


def contract_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every added contract as a JSON document, written, and the rows loaded from them."""
    out = _out(spark, out_dir, "contract_documents")
    users = read_table(spark, data_dir, "user_profiles")
    documents = entities.export_contracts(read_table(spark, data_dir, "contract_events"), users, _accepted(spark, data_dir))
    return entities.load_contracts(write_table(documents, f"{out}/documents")).drop("reject_reason")


def declared_order_view(spark: SparkSession, data_dir: str) -> DataFrame:
    records = logs.distinct_records(read_table(spark, data_dir, "order_log"))
    return views.register(views.declared_orders(records), views.ORDERS_VIEW)


def declared_order_analysis_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared orders with ``analysis``, the verdicts attached to each order, as a named view."""
    records = logs.distinct_records(read_table(spark, data_dir, "order_log"))
    return views.register(views.declared_orders(records, analysis=True), views.ORDERS_ANALYSIS_VIEW)


def declared_verdict_view(spark: SparkSession, data_dir: str) -> DataFrame:
    records = logs.distinct_records(read_table(spark, data_dir, "verdict_log"))
    return views.register(views.declared_verdicts(records), views.VERDICTS_VIEW)


def append_rider_locations(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append the location inserts to an append-only table; returns the batch."""
    target = table_dir or run_dir(spark, "rider_locations")
    rows = read_table(spark, data_dir, "rider_locations").select(
        F.col("profile_id").cast("string"), F.col("latitude").cast("double"), F.col("longitude").cast("double")
    )
    rows.write.mode("append").parquet(target)
    return spark.read.parquet(target)
