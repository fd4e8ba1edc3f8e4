"""Message keys and state predicates as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow import schemas as S


def order_key(
    order_id: str = "order_id",
    user_name: str = "user_name",
    product_name: str = "product_name",
    is_fraud: str = "is_fraud",
) -> Column:
    """``{id}_{user name}_{product name}_{isFraud}``, names verbatim.

    Null when any part is null (decoded orders never have null parts).
    """
    sep = F.lit("_")
    return F.concat(
        F.col(order_id).cast("string"),
        sep,
        F.col(user_name),
        sep,
        F.col(product_name),
        sep,
        F.lower(F.col(is_fraud).cast("string")),
    )


def is_terminal(state: Column | str = "state") -> Column:
    """Exactly FINISHED, or beginning with FAILED in any case (no trimming)."""
    s = F.col(state) if isinstance(state, str) else state
    return (s == F.lit(S.FINISHED)) | F.upper(s).startswith(S.FAILED_PREFIX)


def state_rank(state: Column | str = "state") -> Column:
    """Progress rank: CREATED 0, VALIDATED 1, FINISHED 2, any-case FAILED prefix 2, else -1."""
    s = F.col(state) if isinstance(state, str) else state
    return (
        F.when(s == F.lit(S.CREATED), 0)
        .when(s == F.lit(S.VALIDATED), 1)
        .when(s == F.lit(S.FINISHED), 2)
        .when(F.upper(s).startswith(S.FAILED_PREFIX), 2)
        .otherwise(-1)
    )


def parse_long(text: Column) -> Column:
    """An optionally signed decimal integer that fits 64 bits, else null.

    The whole text must be digits after an optional sign: no spaces.
    """
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))
