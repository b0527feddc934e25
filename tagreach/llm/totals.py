"""Vectors of counts and bitmaps of fixed size, gathered over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagreach.llm.words import small_batches

BLOCK = 1 << 12
_ROWS = "block int, counts binary"


def summed(rows: DataFrame, text_column: str, size: int,
           count: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Sum ``count(batch)``, vectors of ``size`` whole numbers, over all rows.

    A task adds up its own batches first.  The vectors then travel in blocks,
    and each block is summed as a stream, so memory depends on ``size`` alone.
    """
    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-size // BLOCK) * BLOCK, np.int64)
        for batch in small_batches(batches, text_column):
            total[:size] += count(batch)
        blocks = total.astype(np.uint32 if total.max(initial=0) < 2**32 else np.uint64)
        yield pa.RecordBatch.from_pydict({
            "block": pa.array(range(len(total) // BLOCK), pa.int32()),
            "counts": pa.array([b.tobytes() for b in blocks.reshape(-1, BLOCK)], pa.binary())})

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = counts.as_buffer()
                part = np.frombuffer(raw, np.uint32 if raw.size == 4 * BLOCK else np.uint64)
                sums.setdefault(block, np.zeros(BLOCK, np.int64))
                sums[block] += part.astype(np.int64)
        yield pa.RecordBatch.from_pydict({
            "block": pa.array(list(sums), pa.int32()),
            "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    out = np.zeros(-(-size // BLOCK) * BLOCK, np.int64)
    for row in rows.mapInArrow(within, _ROWS).repartition("block").mapInArrow(
            across, _ROWS).toLocalIterator():
        out[row["block"] * BLOCK:(row["block"] + 1) * BLOCK] = np.frombuffer(row["counts"], np.int64)
    return out[:size]


def bitmap_of(rows: DataFrame, bits: int) -> np.ndarray:
    """``2**bits`` bits, of which those at the last ``bits`` bits of any ``hash`` are set."""
    bit = F.col("hash").bitwiseAND((1 << bits) - 1) + 1
    out = np.zeros((1 << bits) // 8, np.uint8)
    for row in rows.select(F.bitmap_bucket_number(bit).alias("bucket"),
                           F.bitmap_bit_position(bit).alias("position")).groupBy("bucket").agg(
            F.bitmap_construct_agg("position").alias("bits")).toLocalIterator():
        start = (row["bucket"] - 1) * len(row["bits"])
        out[start:start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return out
