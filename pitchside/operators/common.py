"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.columns import col

#: Largest lookup table (in rows) that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 500_000


def sized_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for a broadcast join only when it holds at most ``max_rows``
    rows (default ``BROADCAST_MAX_ROWS``). Larger inputs stay unmarked, so
    Spark plans a shuffle join (and adaptive execution can still split
    skewed keys)."""
    if max_rows is None:
        max_rows = BROADCAST_MAX_ROWS
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column taken in decimal arithmetic.

    The result does not depend on how rows are split across tasks, so a
    rounded total is the same on one core or a thousand executors. NULL and
    NaN values are skipped as missing. The result is a decimal; round it
    with :func:`pitchside.functions.rnd`, which returns a double.
    """
    return F.sum(col(c).try_cast("decimal(30,9)"))


def exact_avg(c: Column | str) -> Column:
    """Mean of a double column taken in decimal arithmetic (see exact_sum)."""
    return F.avg(col(c).try_cast("decimal(30,9)"))


def pick_fetch(df: DataFrame, latest: bool = True, slice_cols=("league", "season"),
               ts: str = "fetched_at") -> DataFrame:
    """Rows of the latest (or earliest) fetch of each slice, repeats kept.

    The per-slice mark is a tiny aggregate joined back by broadcast, so the
    large table is never shuffled, however many rows one slice holds.
    """
    pick = F.max(ts) if latest else F.min(ts)
    marks = df.groupBy(*slice_cols).agg(pick.alias(ts))
    return df.join(sized_broadcast(marks), [*slice_cols, ts], "left_semi").select(*df.columns)


def order_nulls_last(*specs: tuple[str, bool]) -> list[Column]:
    """Sort keys from ``(column, descending)`` pairs, NULLs last."""
    return [F.col(c).desc_nulls_last() if d else F.col(c).asc_nulls_last() for c, d in specs]
