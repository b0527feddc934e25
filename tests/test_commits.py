"""What readers see while tables are written: the old state, then the new one, never a part."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tagreach.plans.cells import read_replaced, replace_table
from tagreach.streaming.sinks import BatchTable, new_attempt

NUMBERS = T.StructType([T.StructField("n", T.LongType())])


def _numbers(df) -> list[int]:
    return sorted(r["n"] for r in df.collect())


def test_rows_count_once_their_attempt_is_committed(spark, tmp_path):
    table = BatchTable(f"{tmp_path}/t", NUMBERS)
    table.create(spark)
    assert _numbers(table.read(spark)) == []
    table.write(spark.range(2).toDF("n"), 0)
    lost, attempt = new_attempt(), new_attempt()
    table.put(spark.range(5, 7).toDF("n"), 1, lost)          # stopped before its commit
    assert _numbers(table.read(spark)) == [0, 1]
    table.put(spark.range(5, 8).toDF("n"), 1, attempt)
    table.log.commit(spark, 1, attempt)
    assert _numbers(table.read(spark)) == [0, 1, 5, 6, 7]
    table.write(spark.range(5, 8).toDF("n"), 1)              # replayed after its commit
    table.create(spark)
    assert _numbers(table.read(spark)) == [0, 1, 5, 6, 7]
    table.compact(spark, lambda rows: rows.where("n > 0"), 1)
    table.write(spark.range(9, 10).toDF("n"), 2)
    assert _numbers(table.read(spark)) == [1, 5, 6, 7, 9]


def test_replaced_tables_change_as_a_whole(spark, tmp_path):
    path = f"{tmp_path}/table"
    assert _numbers(replace_table(spark.range(3).toDF("n"), path)) == [0, 1, 2]
    # The new contents may come from the table itself.
    assert _numbers(replace_table(read_replaced(spark, path).select(F.col("n") + 1).toDF("n"),
                                  path)) == [1, 2, 3]
    failing = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("made up")))
                                    .otherwise(F.col("id")).cast("long").alias("n"))
    with pytest.raises(Exception, match="made up"):
        replace_table(failing, path)
    assert _numbers(read_replaced(spark, path)) == [1, 2, 3]
    empty = replace_table(spark.range(0).toDF("n"), path)
    assert empty.columns == ["n"] and _numbers(empty) == []


def _messages(spark, path: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, "value string, offset long").select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("profiles").alias("topic"), F.lit(0).alias("partition"), "offset",
        F.timestamp_seconds(F.col("offset")).alias("timestamp"), F.lit(0).alias("timestampType"),
    ).coalesce(1).write.mode("append").parquet(path)
