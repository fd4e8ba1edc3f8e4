"""Side-table lookups by name.

Side tables are searched by name, not by id, and the first match in
insertion order wins: the row with the lowest ``pos``.  Reducing a table to
one row per name first means repeated names never multiply joined rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_name(table: DataFrame, columns: list[str], name: str = "name", pos: str = "pos") -> DataFrame:
    """One row per exact name: the given columns of the lowest-pos row."""
    picked = F.min_by(F.struct(*[F.col(c) for c in columns], F.col(pos).alias("_pos")), F.col(pos))
    return table.groupBy(name).agg(picked.alias("_first")).select(
        name, *[F.col("_first")[c].alias(c) for c in columns], F.col("_first")["_pos"].alias(pos)
    )


# A side table reduced to one row per name is broadcast only when it has at
# most this many rows; larger sides are shuffled and left to adaptive
# execution, which splits skewed partitions of the large side.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``side`` with a broadcast hint if its row count is within ``max_rows``.

    The count runs one small job over the reduced side table; the bound keeps
    a broadcast from growing with the data.
    """
    n = side.limit(max_rows + 1).count()
    return F.broadcast(side) if n <= max_rows else side
