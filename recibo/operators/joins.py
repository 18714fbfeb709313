"""Join helpers that keep broadcasts behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default largest dimension (in rows) shipped to every executor.  Store and
# category tables stay far below it; product tables may grow past it, and then
# the join falls back to a shuffle that adaptive execution can split on skew.
DEFAULT_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, proven cheaply.

    ``take`` scans partitions a few at a time and stops as soon as
    ``max_rows + 1`` rows are found, and the rows carry no column, so the
    proof reads little of a large table and only tiny rows reach the driver.
    """
    if max_rows <= 0:
        return False
    return len(df.select(F.lit(1).alias("_")).take(max_rows + 1)) <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably has at most
    ``max_rows`` rows (:func:`fits_broadcast`); otherwise ask for a shuffle,
    which adaptive execution can still split on skew.

    Without that request Spark would go by the size of the files, and long ids
    made from well compressed columns take many times that in memory."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df.hint("merge")
