"""Idempotent stream sinks and the runner used by every streaming job.

``BatchTable`` holds one folder per attempt at a micro-batch,
``<path>/batch_id=N/attempt=X``.  An attempt counts once a commit record names
it, and of several committed attempts at one batch only one is read.  A batch
replayed after a failure therefore changes nothing, readers never see half a
batch, and nothing they may be reading is overwritten.  Readers fold the
batches (latest per key, sums, and so on), which keeps every sink correct
however records spread over micro-batches or arrive late.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

COMMITS = "batch_id long, attempt string"


def new_attempt() -> str:
    return uuid.uuid4().hex


class CommitLog:
    """Which attempt at every batch counts; one small file per commit."""

    def __init__(self, path: str):
        self.path = path

    def commit(self, spark: SparkSession, batch_id: int, attempt: str) -> None:
        spark.range(1).coalesce(1).select(
            F.lit(batch_id).cast("long").alias("batch_id"), F.lit(attempt).alias("attempt")).write.mode(
            "append").parquet(self.path)

    def exists(self, spark: SparkSession) -> bool:
        try:
            spark.read.schema(COMMITS).parquet(self.path)
        except AnalysisException:
            return False
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        """One attempt per committed batch."""
        return spark.read.schema(COMMITS).parquet(self.path).groupBy("batch_id").agg(
            F.min("attempt").alias("attempt"))


class BatchTable:
    """A table that a stream fills batch by batch.

    Tables filled by the same stream may share ``log``: their rows then appear
    together.  ``compact`` folds the batches up to some batch into a snapshot
    under ``<path>/_snapshots`` (Spark skips folders starting with ``_`` when it
    lists batches).  ``read`` returns the newest snapshot plus the batches after
    it, so reads stay proportional to the folded state and the recent batches.
    """

    def __init__(self, path: str, schema: T.StructType, log: CommitLog | None = None):
        self.path = path.rstrip("/")
        self.schema = schema
        self.log = log or CommitLog(f"{self.path}/_commits")
        self.snapshots = CommitLog(f"{self.path}/_snapshot_commits")

    @property
    def _rows_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields)
                            + [T.StructField("batch_id", T.LongType())])

    def create(self, spark: SparkSession) -> None:
        """Make the table exist (empty), so it can be read before any batch; keeps an old one."""
        if not self.log.exists(spark):
            self.log.commit(spark, -1, "none")
        try:
            spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException:
            spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name)
                                    for f in self.schema)).write.parquet(
                f"{self.path}/batch_id=-1/attempt=none")

    def put(self, df: DataFrame, batch_id: int, attempt: str) -> None:
        """Write the rows of one attempt; they count once the log has its commit."""
        df.select(*self.schema.fieldNames()).write.parquet(
            f"{self.path}/batch_id={batch_id}/attempt={attempt}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit one batch."""
        attempt = new_attempt()
        self.put(df, batch_id, attempt)
        self.log.commit(df.sparkSession, batch_id, attempt)

    def read(self, spark: SparkSession) -> DataFrame:
        """Rows of the newest snapshot and of every committed batch after it, with batch_id."""
        last = (self.snapshots.read(spark).orderBy(F.desc("batch_id")).first()
                if self.snapshots.exists(spark) else None)
        commits = self.log.read(spark).where(F.col("batch_id") > (last["batch_id"] if last else -1))
        attempt = [T.StructField("attempt", T.StringType())]
        batches = spark.read.schema(T.StructType(self._rows_schema.fields + attempt)).parquet(
            self.path).join(commits, ["batch_id", "attempt"], "left_semi").select(
            self._rows_schema.fieldNames())
        if last is None:
            return batches
        folded = spark.read.schema(self._rows_schema).parquet(
            f"{self.path}/_snapshots/upto={last['batch_id']}/attempt={last['attempt']}")
        return folded.unionByName(batches)

    def compact(self, spark: SparkSession, fold: Callable[[DataFrame], DataFrame],
                upto: int) -> None:
        """Write ``fold`` of every row up to batch ``upto`` as the newest snapshot.

        ``fold`` maps rows (with batch_id) to rows of the same columns whose
        fold equals the fold of its input; readers then get the same result
        from the snapshot plus later batches as from the whole history.
        """
        attempt = new_attempt()
        rows = self.read(spark).where(F.col("batch_id") <= upto)
        fold(rows).select(*self._rows_schema.fieldNames()).write.parquet(
            f"{self.path}/_snapshots/upto={upto}/attempt={attempt}")
        self.snapshots.commit(spark, upto, attempt)


def run_stream(stream: DataFrame, checkpoint: str,
               batch_fn: Callable[[DataFrame, int], None] | None = None,
               output_mode: str = "append", trigger: dict | None = None,
               sink_format: str | None = None, sink_path: str | None = None,
               sink_options: dict | None = None, wait: bool = True,
               name: str | None = None) -> StreamingQuery:
    """Start a stream with a checkpoint; a restart resumes where it stopped.

    Either ``batch_fn`` (a foreachBatch function) or a built-in sink format
    (file sinks are exactly-once through their metadata log) is used.  The
    default trigger processes what is available and stops.  With a timed
    trigger such as ``{"processingTime": "5 seconds"}`` and ``wait`` the job
    processes the input that has arrived and stops; with ``wait=False`` it
    keeps running and the caller holds the returned query.
    """
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .outputMode(output_mode))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        writer = writer.format(sink_format or "parquet")
        for k, v in (sink_options or {}).items():
            writer = writer.option(k, v)
        if sink_path:
            writer = writer.option("path", sink_path)
    query = writer.start()
    if wait:
        if "availableNow" in (trigger or {"availableNow": True}) or "once" in trigger:
            query.awaitTermination()
        else:
            # A timed trigger never ends by itself: process what has arrived,
            # then stop cleanly (the checkpoint keeps the progress).
            try:
                query.processAllAvailable()
            finally:
                query.stop()
        if query.exception() is not None:
            raise query.exception()
    return query
