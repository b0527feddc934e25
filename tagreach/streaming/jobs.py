"""Structured Streaming jobs.

Each job takes a streaming DataFrame, an output folder and a checkpoint
folder.  Restarting a job with the same checkpoint resumes after the last
committed micro-batch; sinks are idempotent per batch, so a replayed batch
changes nothing.  Each job has a reader that folds its output into the
current result.  A job returns its query; with ``wait=False`` it keeps running
until the caller stops it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagreach.functions import utc_day
from tagreach.operators import cells as cell_ops
from tagreach.operators import counters as counter_ops
from tagreach.operators import fronts, scoring
from tagreach.operators import profiles as prof
from tagreach.operators import text as text_ops
from tagreach.session import spread
from tagreach.sources import decoded_records
from tagreach.streaming.buckets import BucketStore
from tagreach.streaming.sinks import BatchTable, CommitLog, new_attempt, run_stream


# ---------------------------------------------------------------- lines

def copy_lines(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
               wait: bool = True):
    """Land a line stream unchanged in a Parquet table (exactly-once file sink)."""
    return run_stream(lines.select("value", "ts"), checkpoint, sink_format="parquet",
               sink_path=out, trigger=trigger, wait=wait)


def read_lines(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("value string, ts timestamp").parquet(out)


BATCH_COUNTS = T.StructType([T.StructField("batch_start", T.TimestampType()),
                             T.StructField("word", T.StringType()),
                             T.StructField("count", T.LongType())])


def batch_word_counts(lines: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None, seconds: int = 1, wait: bool = True):
    """Count words per one-second batch of ts; counts are never cumulative.

    Each micro-batch writes its own partial counts; a second whose lines are
    split over micro-batches (late rows) is summed when read.
    """
    table = BatchTable(out, BATCH_COUNTS)
    table.create(lines.sparkSession)

    def each(df: DataFrame, batch_id: int):
        table.write(text_ops.batch_word_counts(df, seconds), batch_id)

    return run_stream(lines, checkpoint, each, trigger=trigger or {"availableNow": True}, wait=wait)


def read_batch_word_counts(spark: SparkSession, out: str) -> DataFrame:
    rows = BatchTable(out, BATCH_COUNTS).read(spark)
    return rows.groupBy("batch_start", "word").agg(F.sum("count").cast("long").alias("count"))


PANES = T.StructType([T.StructField("pane", T.LongType()),
                      T.StructField("word", T.StringType()),
                      T.StructField("count", T.LongType())])


def sliding_word_counts(lines: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None, slide_seconds: int = 2, wait: bool = True):
    """Keep per-pane word counts of the stream; windows are derived when read.

    The pane table is the window state: it survives restarts, and a late line
    simply adds to its pane, so every row counts however late it arrives.
    """
    table = BatchTable(out, PANES)
    table.create(lines.sparkSession)

    def each(df: DataFrame, batch_id: int):
        table.write(text_ops.pane_counts(df, slide_seconds), batch_id)

    return run_stream(lines, checkpoint, each, trigger=trigger, wait=wait)


def read_sliding_word_counts(spark: SparkSession, out: str, size_seconds: int = 600,
                             slide_seconds: int = 2) -> DataFrame:
    panes = BatchTable(out, PANES).read(spark).drop("batch_id")
    return text_ops.sliding_counts_from_panes(panes, size_seconds, slide_seconds)


# ---------------------------------------------------------------- topics

def read_topic(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
               dedupe: bool = True, wait: bool = True):
    """Land a topic's records decoded to text (key dropped), exactly once.

    Stored repeats of a record (same topic, partition, offset) are dropped by
    streaming de-duplication, which remembers every key in the checkpoint, so
    that no record counts as too late.
    """
    rows = records
    if dedupe:
        rows = rows.dropDuplicates(prof.RECORD_KEY)
    return run_stream(decoded_records(rows), checkpoint, sink_format="parquet", sink_path=out,
               trigger=trigger, wait=wait)


def publish_lines(lines: DataFrame, topic: str, checkpoint: str, out: str | None = None,
                  bootstrap_servers: str | None = None, trigger: dict | None = None,
                  wait: bool = True):
    """Clean each line and publish it as one keyless message to ``topic``.

    With ``bootstrap_servers`` the broker sink is used; otherwise the messages
    land in a Parquet folder in the broker's layout.  The folder holds each
    message once; a broker may hold some twice after a failed batch is retried.
    """
    msgs = lines.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                        text_ops.clean_line("value").cast("binary").alias("value"))
    if bootstrap_servers:
        return run_stream(msgs, checkpoint, sink_format="kafka", trigger=trigger,
                   sink_options={"kafka.bootstrap.servers": bootstrap_servers}, wait=wait)
    else:
        return run_stream(msgs, checkpoint, sink_format="parquet", sink_path=out, trigger=trigger,
                          wait=wait)


# ---------------------------------------------------------------- profiles

def score_stream(records: DataFrame, ads: DataFrame, out: str, checkpoint: str,
                 trigger: dict | None = None, wait: bool = True):
    """Score every valid record against every ad as it arrives.

    The only state is the de-duplication of stored repeats by record key; late
    records are scored like all others.
    """
    valid = (prof.valid_profiles(records)
             .select(*prof.RECORD_KEY, "user_id", "f1", "f2")
             .dropDuplicates(prof.RECORD_KEY))
    scored = prof.score_against_ads(valid, ads, ["partition", "offset", "user_id"])
    return run_stream(scored, checkpoint, sink_format="parquet", sink_path=out, trigger=trigger,
                      wait=wait)


LATEST = T.StructType([T.StructField("user_id", T.StringType()),
                       T.StructField("f1", T.DoubleType()), T.StructField("f2", T.DoubleType()),
                       T.StructField("timestamp", T.TimestampType()),
                       T.StructField("partition", T.IntegerType()),
                       T.StructField("offset", T.LongType())])


def latest_profiles(records: DataFrame, out: str, checkpoint: str,
                    trigger: dict | None = None, wait: bool = True):
    """Keep each user's latest valid feature vector as streaming state.

    A stateful max over (timestamp, partition, offset) per user: the state
    store keeps one row per user across micro-batches and restarts, and each
    micro-batch writes the users it changed.
    """
    valid = prof.valid_profiles(records)
    state = valid.groupBy("user_id").agg(F.max(F.struct(
        "timestamp", "partition", "offset", "f1", "f2")).alias("_m"))
    table = BatchTable(out, LATEST)
    table.create(records.sparkSession)

    def each(df: DataFrame, batch_id: int):
        table.write(df.select("user_id", "_m.f1", "_m.f2", "_m.timestamp",
                              "_m.partition", "_m.offset"), batch_id)

    return run_stream(state, checkpoint, each, output_mode="update", trigger=trigger, wait=wait)


def read_latest_profiles(spark: SparkSession, out: str) -> DataFrame:
    rows = BatchTable(out, LATEST).read(spark)
    best = rows.groupBy("user_id").agg(F.max(F.struct(
        "timestamp", "partition", "offset", "f1", "f2")).alias("_m"))
    return best.select("user_id", F.array("_m.f1", "_m.f2").alias("features"),
                       "_m.timestamp", "_m.partition", "_m.offset")


QUARANTINE = T.StructType([T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType()),
                           T.StructField("value", T.StringType()),
                           T.StructField("reason", T.StringType())])


def _live_tables(out: str) -> tuple[BatchTable, BatchTable]:
    log = CommitLog(f"{out}/_commits")
    return BatchTable(f"{out}/latest", LATEST, log), BatchTable(f"{out}/quarantine", QUARANTINE, log)


def _newest(rows: DataFrame) -> DataFrame:
    """Each user's latest message, as a row of the ``latest`` table with its batch."""
    best = rows.groupBy("user_id").agg(F.max(F.struct(
        "timestamp", "partition", "offset", "f1", "f2", "batch_id")).alias("_m"))
    return best.select("user_id", "_m.f1", "_m.f2", "_m.timestamp", "_m.partition",
                       "_m.offset", "_m.batch_id")


def live_scoring(records: DataFrame, ads: DataFrame, out: str, checkpoint: str,
                 trigger: dict | None = None, wait: bool = True):
    """The live scoring job: parse, quarantine, keep each user's latest message.

    The state is one row per user, however many ads there are; the scores follow
    from it when they are read.  Invalid records go to ``quarantine``.  Both
    tables of a batch become visible with one commit record.  The latest
    (timestamp, partition, offset) wins, so late records never replace newer ones.
    """
    spark = records.sparkSession
    latest, bad = _live_tables(out)
    for t in (latest, bad):
        t.create(spark)

    def each(df: DataFrame, batch_id: int):
        attempt = new_attempt()
        fields = prof.profile_fields(df).persist()
        try:
            bad.put(fields.where(F.col("reason").isNotNull()).dropDuplicates(prof.RECORD_KEY)
                    .select("partition", "offset", F.col("text").alias("value"), "reason"),
                    batch_id, attempt)
            latest.put(prof.latest_profiles(fields.where(F.col("reason").isNull())), batch_id, attempt)
            latest.log.commit(df.sparkSession, batch_id, attempt)
        finally:
            fields.unpersist()

    return run_stream(records, checkpoint, each, trigger=trigger, wait=wait)


def read_live_scores(spark: SparkSession, out: str, ads: DataFrame) -> DataFrame:
    """The current score of every (user, ad), with the position of the message behind it."""
    users = spread(_newest(_live_tables(out)[0].read(spark)))
    return prof.score_against_ads(users, ads, ["user_id", "timestamp", "partition", "offset"])


def read_live_quarantine(spark: SparkSession, out: str) -> DataFrame:
    rows = _live_tables(out)[1].read(spark)
    return rows.dropDuplicates(["partition", "offset"]).drop("batch_id")


DAILY = T.StructType([T.StructField("day", T.DateType()),
                      T.StructField("users_est", T.DoubleType())])


def daily_profile_users(records: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None, rsd: float = 0.005, wait: bool = True):
    """Estimated distinct users with valid messages per UTC day (HyperLogLog++).

    The per-day sketches are streaming state; each micro-batch writes the
    days whose estimate changed.
    """
    valid = prof.valid_profiles(records)
    daily = valid.groupBy(utc_day("timestamp").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_est"))
    table = BatchTable(out, DAILY)
    table.create(records.sparkSession)
    return run_stream(daily, checkpoint, table.write, output_mode="update", trigger=trigger,
                      wait=wait)


def read_daily_profile_users(spark: SparkSession, out: str) -> DataFrame:
    rows = BatchTable(out, DAILY).read(spark)
    return rows.groupBy("day").agg(F.max_by("users_est", "batch_id").alias("users_est"))


# ---------------------------------------------------------------- counters

COUNTS = T.StructType([T.StructField("counter", T.StringType()),
                       T.StructField("count", T.LongType())])


def counter_updates(hits: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                    wait: bool = True):
    """Count distinct hits per counter as streaming state.

    Retried hits are removed by streaming de-duplication on hit_id, however
    late they or other hits arrive; the running count per counter is state,
    and each micro-batch writes the counters it changed.
    """
    counted = (hits.where(F.col("counter").isNotNull()).select("hit_id", "counter")
               .dropDuplicates(["hit_id"]))
    running = counted.groupBy("counter").agg(F.count(F.lit(1)).alias("count"))
    table = BatchTable(out, COUNTS)
    table.create(hits.sparkSession)
    return run_stream(running, checkpoint, table.write, output_mode="update", trigger=trigger,
                      wait=wait)


def read_counters(spark: SparkSession, out: str, totals: DataFrame) -> DataFrame:
    rows = BatchTable(out, COUNTS).read(spark)
    latest = rows.groupBy("counter").agg(F.max("count").alias("count"))
    return counter_ops.add_counts(totals, latest)


# ---------------------------------------------------------------- clicks

AD_HOURS = T.StructType([T.StructField("ad_id", T.StringType()),
                         T.StructField("hour", T.TimestampType()),
                         T.StructField("shown", T.LongType()),
                         T.StructField("clicked", T.LongType())])


def ad_clicks(impressions: DataFrame, clicks: DataFrame, out: str, checkpoint: str,
              trigger: dict | None = None, wait: bool = True):
    """Count every ad's impressions and clicked impressions by hour, as both arrive.

    A stream-stream join finds each clicked impression once, whichever side
    comes first.  No watermark is set: impressions and clicks stay in the state,
    so none is ever too late.  Each micro-batch writes what it adds to the counts.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600).alias("hour")
    shown = impressions.select("impression_id", "ad_id", hour).dropDuplicates(["impression_id"])
    hit = clicks.where(F.col("impression_id").isNotNull()).select("impression_id").dropDuplicates()
    count = lambda n: F.lit(n).cast("long")
    added = shown.select("ad_id", "hour", count(1).alias("shown"), count(0).alias("clicked")).unionByName(
        shown.join(hit, "impression_id").select(
            "ad_id", "hour", count(0).alias("shown"), count(1).alias("clicked")))
    table = BatchTable(out, AD_HOURS)
    table.create(impressions.sparkSession)

    def each(df: DataFrame, batch_id: int):
        table.write(_ad_hours(df), batch_id)

    return run_stream(added, checkpoint, each, trigger=trigger, wait=wait)


def _ad_hours(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ad_id", "hour").agg(F.sum("shown").alias("shown"),
                                             F.sum("clicked").alias("clicked"))


def read_ad_clicks(spark: SparkSession, out: str) -> DataFrame:
    return _ad_hours(BatchTable(out, AD_HOURS).read(spark))


# ---------------------------------------------------------------- cells

EVENTS = T.StructType([
    T.StructField("row_key", T.StringType()), T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("_e", T.StructType([
        T.StructField("phase", T.IntegerType(), False), T.StructField("ord", T.LongType()),
        T.StructField("value", T.BinaryType()), T.StructField("alive", T.BooleanType())]))])


def _cell_store(out: str) -> BucketStore:
    return BucketStore(out, {"cells": EVENTS}, "row_key")


def cell_changes_stream(changes: DataFrame, base_cells: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None, wait: bool = True,
                        reading_seconds: float = 3600):
    """Upsert each micro-batch of the change log into the stored cell table.

    The table starts as the newest version of every cell of ``base_cells``, in
    hash buckets of row keys.  A micro-batch rewrites the buckets that its valid
    puts and deletes touch.  Each cell keeps its last event, deletes included, so
    the order in which changes arrive does not matter; a batch that is replayed
    after it was merged is passed over.  Files out of use are removed once no
    reader that began before needs them (``reading_seconds``).
    """
    store = _cell_store(out)

    def merge(events: DataFrame, buckets: set[int], batch_id: int):
        spark = events.sparkSession
        rows = store.in_buckets(events.unionByName(store.read(spark, "cells", buckets)))
        store.replace(spark, {"cells": rows.groupBy("bucket", *cell_ops.CELL).agg(
            F.max("_e").alias("_e"))}, buckets, batch_id)
        store.clean(spark, reading_seconds)

    if store.manifest(changes.sparkSession)[0] is None:
        merge(cell_ops.dump_events(base_cells), set(range(store.buckets)), -1)

    def each(df: DataFrame, batch_id: int):
        if store.manifest(df.sparkSession)[0] < batch_id:
            events = cell_ops.change_events(df).persist()
            try:
                merge(events, store.touched(events), batch_id)
            finally:
                events.unpersist()

    return run_stream(changes, checkpoint, each, trigger=trigger, wait=wait)


def read_cell_table(spark: SparkSession, out: str) -> DataFrame:
    """The current value of every cell."""
    return _cell_store(out).read(spark, "cells").where("_e.alive").select(
        *cell_ops.CELL, F.col("_e.value").alias("value"))


# ---------------------------------------------------------------- score table

SCORES = T.StructType([T.StructField("user_id", T.StringType()),
                       T.StructField("ad_id", T.StringType()),
                       T.StructField("score", T.DoubleType()),
                       *[f for f in LATEST.fields if f.name in ("timestamp", "partition", "offset")]])


def _score_store(out: str) -> BucketStore:
    return BucketStore(out, {"latest": LATEST, "scores": SCORES}, "user_id", age="timestamp")


def _merged_latest(store: BucketStore, now: DataFrame, buckets: set[int]) -> DataFrame:
    """The latest message of every user in ``buckets``, those of ``now`` included."""
    merged = store.in_buckets(now.unionByName(store.read(now.sparkSession, "latest", buckets)))
    return merged.groupBy("bucket", "user_id").agg(F.max(F.struct(
        "timestamp", "partition", "offset", "f1", "f2")).alias("_m")).select(
        "bucket", "user_id", "_m.*")


def score_table(records: DataFrame, ads: DataFrame, out: str, checkpoint: str,
                expire_hours: float | None = None, reading_seconds: float = 3600,
                trigger: dict | None = None, wait: bool = True):
    """Keep the score of every user and ad as plain rows that other programs can read.

    Users lie in hash buckets.  A micro-batch merges its messages into the
    buckets of their users, the latest (timestamp, partition, offset) wins, and
    writes the scores of these buckets anew.  With ``expire_hours``, users whose
    latest message is that much older than the newest of all are dropped with
    their scores, also from buckets without new messages; a newer message brings
    them back.  Files out of use are removed after ``reading_seconds``.
    """
    store = _score_store(out)

    def each(df: DataFrame, batch_id: int):
        spark = df.sparkSession
        last, manifest = store.manifest(spark)
        if last is not None and last >= batch_id:
            return
        now = prof.latest_profiles(prof.valid_profiles(df)).select(LATEST.fieldNames()).persist()
        try:
            buckets = store.touched(now)
            rows = [row for row in manifest if row["table"] == "latest"]
            newest = max([row["newest"] for row in rows] + [
                t for t in now.agg(F.max("timestamp")).first() if t], default=None)
            fresh = F.lit(True)
            if expire_hours is not None and newest is not None:
                oldest = newest - timedelta(hours=expire_hours)
                buckets |= {row["bucket"] for row in rows if row["oldest"] < oldest}
                fresh = F.col("timestamp") >= F.lit(oldest)
            latest = _merged_latest(store, now, buckets).where(fresh).persist()
            scores = prof.score_against_ads(
                latest, ads, ["bucket", "user_id", "timestamp", "partition", "offset"])
            store.replace(spark, {"latest": latest, "scores": scores}, buckets, batch_id)
            store.clean(spark, reading_seconds)
            latest.unpersist()
        finally:
            now.unpersist()

    return run_stream(records, checkpoint, each, trigger=trigger, wait=wait)


def read_score_table(spark: SparkSession, out: str) -> DataFrame:
    """Current scores, with the position of the message behind each."""
    return _score_store(out).read(spark, "scores")


# ---------------------------------------------------------------- live audience

AUDIENCE = T.StructType([T.StructField("ad_id", T.StringType()),
                         T.StructField("rank", T.IntegerType()),
                         T.StructField("user_id", T.StringType()),
                         T.StructField("score", T.DoubleType())])
FRONT = T.StructType([f for f in LATEST.fields if f.name in ("user_id", "f1", "f2")])


def _audience_stores(out: str) -> tuple[BucketStore, BucketStore]:
    return (BucketStore(f"{out}/users", {"latest": LATEST, "front": FRONT}, "user_id"),
            BucketStore(f"{out}/audience", {"audience": AUDIENCE}, "ad_id", buckets=8))


def live_audience(records: DataFrame, ads: DataFrame, out: str, checkpoint: str, n: int = 3,
                  reading_seconds: float = 3600, trigger: dict | None = None, wait: bool = True):
    """Keep the ``n`` best users of every ad up to date as messages arrive.

    Users lie in hash buckets, each with its front: the users that can be among
    the best of some ad (see ``operators.fronts``).  A micro-batch merges its
    messages into the buckets of their users and finds the fronts of these
    buckets again, so users who fell back make room for others.  Only the users
    of the fronts are then scored, against every ad.
    """
    users, audience = _audience_stores(out)

    def each(df: DataFrame, batch_id: int):
        spark = df.sparkSession
        awaited = [last is None or last < batch_id
                   for last in (store.manifest(spark)[0] for store in (users, audience))]
        if awaited[0]:
            now = prof.latest_profiles(prof.valid_profiles(df)).select(LATEST.fieldNames()).persist()
            buckets = users.touched(now)
            latest = _merged_latest(users, now, buckets).persist()
            users.replace(spark, {"latest": latest, "front": fronts.bucket_fronts(latest, n)},
                          buckets, batch_id)
            latest.unpersist()
            now.unpersist()
        if awaited[1]:
            best = scoring.top_n_per_group(
                prof.score_against_ads(users.read(spark, "front"), ads, ["user_id"]), "ad_id", n,
                [F.desc("score"), F.desc("user_id")])
            audience.replace(spark, {"audience": audience.in_buckets(best)},
                             set(range(audience.buckets)), batch_id)
        for store in (users, audience):
            store.clean(spark, reading_seconds)

    return run_stream(records, checkpoint, each, trigger=trigger, wait=wait)


def read_live_audience(spark: SparkSession, out: str) -> DataFrame:
    """The audience after the last micro-batch."""
    return _audience_stores(out)[1].read(spark, "audience")


# ---------------------------------------------------------------- snapshots
# Each job's fold, written as rows of its own batch table, so that a long-running
# job can snapshot its sink and keep reads short (see ``BatchTable.compact``).

def _sum_fold(keys: list[str]):
    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("count").cast("long").alias("count"),
                                       F.max("batch_id").alias("batch_id"))
    return fold


def compact_sliding_word_counts(spark: SparkSession, out: str, upto: int) -> None:
    BatchTable(out, PANES).compact(spark, _sum_fold(["pane", "word"]), upto)


def compact_batch_word_counts(spark: SparkSession, out: str, upto: int) -> None:
    BatchTable(out, BATCH_COUNTS).compact(spark, _sum_fold(["batch_start", "word"]), upto)


def compact_counters(spark: SparkSession, out: str, upto: int) -> None:
    """Running counts only grow, so the largest count per counter is the state."""
    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("counter").agg(F.max("count").alias("count"),
                                           F.max("batch_id").alias("batch_id"))
    BatchTable(out, COUNTS).compact(spark, fold, upto)


def compact_live_scores(spark: SparkSession, out: str, upto: int) -> None:
    """Keep each user's latest message."""
    _live_tables(out)[0].compact(spark, _newest, upto)


def compact_latest_profiles(spark: SparkSession, out: str, upto: int) -> None:
    BatchTable(out, LATEST).compact(spark, _newest, upto)


def compact_daily_profile_users(spark: SparkSession, out: str, upto: int) -> None:
    """The estimate written last for a day already covers all earlier batches."""
    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("day").agg(F.max_by("users_est", "batch_id").alias("users_est"),
                                       F.max("batch_id").alias("batch_id"))
    BatchTable(out, DAILY).compact(spark, fold, upto)
