"""Size check for tables that a join may send to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Spark's own estimate of a joined or aggregated table can be far above its
    real size, which turns a join with a tiny table into a shuffle of the big
    side.  Counting at most ``max_rows + 1`` rows proves the bound; above it
    the join is left to Spark (a shuffle join, with AQE's skew handling).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
