"""Keyed state carried across micro-batches with ``applyInPandasWithState``.

Balances (per user) and remaining stock (per product) are folds in event
order: each micro-batch's rows of a key are sorted by (ts, partition,
offset) and applied after the rows of earlier micro-batches, with the
running value kept in the checkpointed state store.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState

INT64_MIN, INT64_MAX = -(1 << 63), (1 << 63) - 1
ORDER = ["ts", "partition", "offset"]
SERIAL_SCHEMA = (
    "partition int, offset bigint, key string, ts timestamp, order_id bigint, user_name string, "
    "fraud_pass boolean, inventory_pass boolean, credit_pass boolean, finished boolean, "
    "balance_after bigint, amount bigint"
)


def _sorted(pdfs: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(ORDER, kind="stable").reset_index(drop=True)


def debit_state(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Ledger rows of one user: amount = price * quantity, applied unless it
    overflows; the balance, which may outgrow 64 bits, is kept in the state."""
    rows = _sorted(pdfs)
    if rows.empty:
        return
    balance = int(state.get[0]) if state.exists else int(rows["opening"].iloc[0])
    amounts, applied, after = [], [], []
    for price, qty in zip(rows["product_price"], rows["quantity"]):
        total = int(price) * int(qty)
        ok = INT64_MIN <= total <= INT64_MAX
        if ok:
            balance -= total
        amounts.append(total if ok else None)
        applied.append(ok)
        after.append(balance if ok and INT64_MIN <= balance <= INT64_MAX else None)
    state.update((str(balance),))
    yield pd.DataFrame(
        {
            "partition": rows["partition"],
            "offset": rows["offset"],
            "ts": rows["ts"],
            "user_name": rows["user_name"],
            "amount": pd.array(amounts, dtype="Int64"),
            "applied": pd.Series(applied, dtype="bool"),
            "balance_after": pd.array(after, dtype="Int64"),
        }
    )


def reserve_state(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Reservations of one product; remaining stock is kept in the state."""
    rows = _sorted(pdfs)
    if rows.empty:
        return
    known = not pd.isna(rows["stock"].iloc[0])
    remaining = (state.get[0] if state.exists else int(rows["stock"].iloc[0])) if known else None
    accepted, left = [], []
    for qty in rows["quantity"]:
        if remaining is None:
            accepted.append(False)
            left.append(None)
            continue
        q = int(qty)
        after = remaining - q
        ok = (q <= 0 or remaining >= q) and INT64_MIN <= after <= INT64_MAX
        if ok:
            remaining = after
        accepted.append(ok)
        left.append(remaining)
    if remaining is not None:
        state.update((remaining,))
    yield pd.DataFrame(
        {
            "partition": rows["partition"],
            "offset": rows["offset"],
            "product_name": rows["product_name"],
            "quantity": rows["quantity"],
            "accepted": pd.Series(accepted, dtype="bool"),
            "remaining": pd.array(left, dtype="Int64"),
        }
    )


def serial_state(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The serial order service for one user: judge each CREATED record on
    its own verdicts, finish it when all pass, and keep the balance."""
    rows = _sorted(pdfs)
    if rows.empty:
        return
    balance = state.get[0] if state.exists else int(rows["balance"].iloc[0])
    credit, done, after, amounts = [], [], [], []
    for price, qty, fraud_ok, stock_ok in zip(rows["product_price"], rows["quantity"], rows["fraud_pass"], rows["inventory_pass"]):
        price, qty = int(price), int(qty)
        total = price * qty
        fits = INT64_MIN <= total <= INT64_MAX
        c = balance >= price
        f = bool(fraud_ok) and bool(stock_ok) and c and fits and INT64_MIN <= balance - total <= INT64_MAX
        if f:
            balance -= total
        credit.append(c)
        done.append(f)
        after.append(balance)
        amounts.append(total if fits else None)
    state.update((balance,))
    yield pd.DataFrame(
        {
            "partition": rows["partition"],
            "offset": rows["offset"],
            "key": rows["key"],
            "ts": rows["ts"],
            "order_id": rows["order_id"],
            "user_name": rows["user_name"],
            "fraud_pass": rows["fraud_pass"].astype("bool"),
            "inventory_pass": rows["inventory_pass"].astype("bool"),
            "credit_pass": pd.Series(credit, dtype="bool"),
            "finished": pd.Series(done, dtype="bool"),
            "balance_after": pd.array(after, dtype="Int64"),
            "amount": pd.array(amounts, dtype="Int64"),
        }
    )
