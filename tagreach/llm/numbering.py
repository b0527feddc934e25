"""Positions in a sorted table, without sorting it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagreach.llm.tables import Stage


def running_totals(rows: DataFrame, order: list[str], amount: str, name: str,
                   stage: Stage) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows before each one in ``order``.

    Rows are split into ranges of the order.  Sums run within a range and start
    at the total of the ranges before it; only one total per range is collected
    in one place.  ``order`` must tell all rows apart.  The rows are stored first,
    because Spark reads them twice to find the ranges.
    """
    ranges = stage.keep(stage.keep(rows).repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").agg(F.sum(amount).alias("total")).select(
        "range", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return ranges.join(F.broadcast(starts), "range").withColumn(
        name, F.col("earlier") + F.coalesce(F.sum(amount).over(within), F.lit(0))).drop(
        "range", "earlier")
