"""Helpers for tables that several steps of a job read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagreach.session import work_dir

# Ids up to this many bytes may be broadcast; more are joined with a shuffle.
BROADCAST_BYTES = 16 << 20


class Stage:
    """Tables of one run of a job, in a fresh folder of the shared storage.

    Writing a table cuts the lineage: later steps read files that outlive any
    executor, and retried tasks see the same rows.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = work_dir(spark, job)
        self.count = 0

    def keep(self, df: DataFrame, compression: str = "snappy") -> DataFrame:
        """Write ``df`` and return the stored table."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.option("compression", compression).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def only_ids(table: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``table`` whose ``column`` is among the stored, distinct 64-bit ``ids``.

    Few ids are broadcast, so that a table of long texts needs no shuffle.
    """
    if ids.count() * 8 <= BROADCAST_BYTES:
        ids = F.broadcast(ids)
    return table.join(ids, column, "left_semi")


def without_ids(table: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``table`` whose ``column`` is not among the stored, distinct 64-bit ``ids``.

    Rows without an id stay, and so do the columns of ``table`` in their order.
    """
    if ids.count() * 8 <= BROADCAST_BYTES:
        ids = F.broadcast(ids)
    return table.join(ids.select(column), column, "left_anti").select(table.columns)
