"""Streaming jobs run over a folder of stored tables.

Each job streams one stored table as its arriving input (the Parquet file is
the first and only file of the stream), runs to the end of the available
input, and returns its folded result.  Output and checkpoint go to a fresh
run folder under the shared checkpoint folder; pointing a job at a folder of
arriving files and a long-running trigger gives the live deployment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagreach.functions import double_text
from tagreach.operators import profiles as prof
from tagreach.plans.profiles import PROFILES_SQL
from tagreach.plans.text import TOKENS_SQL
from tagreach.session import stored, work_dir
from tagreach.sources import Tables, file_stream, table_stream
from tagreach.streaming import jobs


def _run(spark: SparkSession, job: str) -> tuple[str, str]:
    base = work_dir(spark, job)
    return f"{base}/out", f"{base}/checkpoint"


def stream_line_read(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _run(spark, "line_read")
    jobs.copy_lines(table_stream(spark, folder, "text_lines"), out, cp)
    return jobs.read_lines(spark, out)


def stream_batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _run(spark, "batch_word_count")
    jobs.batch_word_counts(table_stream(spark, folder, "text_lines"), out, cp,
                           trigger={"processingTime": "1 second"})
    return jobs.read_batch_word_counts(spark, out)


def stream_sliding_word_count(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _run(spark, "sliding_word_count")
    jobs.sliding_word_counts(table_stream(spark, folder, "text_lines"), out, cp)
    return jobs.read_sliding_word_counts(spark, out)


def stream_topic_read(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _run(spark, "topic_read")
    jobs.read_topic(table_stream(spark, folder, "profile_messages"), out, cp)
    return spark.read.schema(
        "topic string, partition int, offset long, timestamp timestamp, value string").parquet(out)


def stream_topic_publish(spark: SparkSession, folder: str, topic: str = "lines") -> DataFrame:
    out, cp = _run(spark, "topic_publish")
    jobs.publish_lines(table_stream(spark, folder, "text_lines"), topic, cp, out=out)
    return spark.read.schema("topic string, value binary").parquet(out)


def stream_profile_score(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _run(spark, "profile_score")
    ads = prof.scorable_ads(Tables(spark, folder).ad_catalog)
    jobs.score_stream(table_stream(spark, folder, "profile_messages"), ads, out, cp)
    return spark.read.schema("partition int, offset long, user_id string, ad_id string, "
                             "score double").parquet(out)


def latest_profile_per_user(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _run(spark, "latest_profile")
    jobs.latest_profiles(table_stream(spark, folder, "profile_messages"), out, cp)
    return jobs.read_latest_profiles(spark, out)


def _live(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    out, cp = _run(spark, "live_scoring")
    ads = prof.scorable_ads(Tables(spark, folder).ad_catalog)
    jobs.live_scoring(table_stream(spark, folder, "profile_messages"), ads, out, cp,
                      trigger={"processingTime": "5 seconds"})
    return out, ads


def live_profile_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """The whole live job; also leaves its quarantine.

    The score table holds each pair of user and ad once, with the export cell
    (row key user+ad, ``cf:value``) beside the score.
    """
    out, ads = _live(spark, folder)
    scores = jobs.read_live_scores(spark, out, ads).select(
        "user_id", "ad_id", "score", F.col("timestamp").alias("msg_ts"),
        F.concat("user_id", "ad_id").alias("row_key"), F.lit("cf").alias("family"),
        F.lit("value").alias("qualifier"), double_text("score").cast("binary").alias("value"))
    return stored(scores, "live_scores").select("user_id", "ad_id", "score", "msg_ts")


def stream_score_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Live scores in a table of plain rows, one per user and ad, as other programs read them."""
    out, cp = _run(spark, "score_sink")
    ads = prof.scorable_ads(Tables(spark, folder).ad_catalog)
    jobs.score_table(table_stream(spark, folder, "profile_messages"), ads, out, cp)
    return jobs.read_score_table(spark, out).select("user_id", "ad_id", "score",
                                                    "partition", "offset")


def live_score_upkeep(spark: SparkSession, folder: str, parts: int = 3) -> DataFrame:
    """The score table of a job that runs for weeks: users silent for a day leave it.

    The messages arrive in several files, one per micro-batch, and files that no
    reader needs any more are removed on the way.
    """
    base = work_dir(spark, "score_upkeep")
    t = Tables(spark, folder)
    t.profile_messages.repartition(parts).write.parquet(f"{base}/arriving")
    jobs.score_table(
        file_stream(spark, f"{base}/arriving", "profile_messages", max_files_per_trigger=1),
        prof.scorable_ads(t.ad_catalog), f"{base}/out", f"{base}/checkpoint", expire_hours=24)
    return jobs.read_score_table(spark, f"{base}/out").select(
        "user_id", "ad_id", "score", F.col("timestamp").alias("msg_ts"))


def stream_resume(spark: SparkSession, folder: str, parts: int = 4) -> DataFrame:
    """Live scoring stopped on its way and started again on the same checkpoint.

    The messages arrive in several files, one per micro-batch.  The job is
    stopped once it has finished a batch, wherever the next one stands; the
    second run reads only what the checkpoint does not list as processed.
    """
    base = work_dir(spark, "resume")
    t = Tables(spark, folder)
    t.profile_messages.repartition(parts).write.parquet(f"{base}/arriving")
    ads = prof.scorable_ads(t.ad_catalog)

    def start(wait: bool):
        return jobs.live_scoring(
            file_stream(spark, f"{base}/arriving", "profile_messages", max_files_per_trigger=1),
            ads, f"{base}/out", f"{base}/checkpoint", wait=wait)

    first = start(wait=False)
    while first.isActive and not first.recentProgress:
        first.awaitTermination(0.1)
    first.stop()
    start(wait=True)
    return jobs.read_live_scores(spark, f"{base}/out", ads).select("user_id", "ad_id", "score")


def live_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad and hour, impressions and how many of them were clicked, kept as a stream."""
    out, cp = _run(spark, "ad_clicks")
    jobs.ad_clicks(table_stream(spark, folder, "ad_impressions"),
                   table_stream(spark, folder, "ad_clicks"), out, cp)
    return jobs.read_ad_clicks(spark, out)


LIVE_AD_CLICKS_SQL = r"""
SELECT ad_id, date_trunc('hour', ts) AS hour, count(*) AS shown,
       count(*) FILTER (impression_id IN (SELECT impression_id FROM ad_clicks
                                          WHERE impression_id IS NOT NULL)) AS clicked
FROM (SELECT DISTINCT impression_id, ad_id, ts FROM ad_impressions) GROUP BY 1, 2
"""


def live_ad_audience(spark: SparkSession, folder: str) -> DataFrame:
    """For every ad, the three users whose latest messages suit it best, kept as messages arrive."""
    out, cp = _run(spark, "live_audience")
    jobs.live_audience(table_stream(spark, folder, "profile_messages"),
                       prof.scorable_ads(Tables(spark, folder).ad_catalog), out, cp)
    return jobs.read_live_audience(spark, out)


def approx_daily_profile_users(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _run(spark, "daily_profile_users")
    jobs.daily_profile_users(table_stream(spark, folder, "profile_messages"), out, cp)
    return jobs.read_daily_profile_users(spark, out)


def stream_counter_update(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _run(spark, "counter_update")
    jobs.counter_updates(table_stream(spark, folder, "pv_hits"), out, cp)
    return jobs.read_counters(spark, out, Tables(spark, folder).pv_totals)


def stream_cell_upsert(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _run(spark, "cell_upsert")
    jobs.cell_changes_stream(table_stream(spark, folder, "cell_changes"),
                             Tables(spark, folder).user_cells, out, cp)
    return jobs.read_cell_table(spark, out)


# ---------------------------------------------------------------- reference SQL
# What each streaming job holds once its whole input has been processed.

STREAM_LINE_READ_SQL = "SELECT value, ts FROM text_lines"

STREAM_TOPIC_READ_SQL = r"""
SELECT DISTINCT ON (topic, partition, "offset")
       topic, partition, "offset", timestamp, decode(value) AS value
FROM profile_messages
"""

STREAM_TOPIC_PUBLISH_SQL = r"""
SELECT 'lines' AS topic, encode(regexp_replace(value, '[\t\n\r]', '', 'g')) AS value
FROM text_lines
"""

STREAM_PROFILE_SCORE_SQL = ("WITH " + PROFILES_SQL + r"""
SELECT vp.partition, vp."offset", vp.user_id, ads.ad_id, vp.f1 * ads.w1 + vp.f2 * ads.w2 AS score
FROM vp CROSS JOIN ads
""")

LATEST_PROFILE_PER_USER_SQL = ("WITH " + PROFILES_SQL + r"""
SELECT user_id, [f1, f2] AS features, timestamp, partition, "offset" FROM lp
""")

LIVE_PROFILE_SCORING_SQL = ("WITH " + PROFILES_SQL + r"""
SELECT lp.user_id, ads.ad_id, lp.f1 * ads.w1 + lp.f2 * ads.w2 AS score, lp.timestamp AS msg_ts
FROM lp CROSS JOIN ads
""")

STREAM_SCORE_SINK_SQL = ("WITH " + PROFILES_SQL + r"""
SELECT lp.user_id, ads.ad_id, lp.f1 * ads.w1 + lp.f2 * ads.w2 AS score,
       lp.partition, lp."offset"
FROM lp CROSS JOIN ads
""")

LIVE_SCORE_UPKEEP_SQL = ("WITH " + PROFILES_SQL + r"""
SELECT lp.user_id, ads.ad_id, lp.f1 * ads.w1 + lp.f2 * ads.w2 AS score, lp.timestamp AS msg_ts
FROM lp CROSS JOIN ads
WHERE lp.timestamp >= (SELECT max(timestamp) FROM lp) - INTERVAL 24 HOUR
""")

STREAM_RESUME_SQL = ("WITH " + PROFILES_SQL + r"""
SELECT lp.user_id, ads.ad_id, lp.f1 * ads.w1 + lp.f2 * ads.w2 AS score
FROM lp CROSS JOIN ads
""")

LIVE_AD_AUDIENCE_SQL = ("WITH " + PROFILES_SQL + r""",
cur AS (SELECT lp.user_id, ads.ad_id, lp.f1 * ads.w1 + lp.f2 * ads.w2 AS score
        FROM lp CROSS JOIN ads)
SELECT ad_id, rank, user_id, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ad_id ORDER BY score DESC, user_id DESC)
                 AS INTEGER) AS rank FROM cur) WHERE rank <= 3
""")

STREAM_BATCH_WORD_COUNT_SQL = ("WITH " + TOKENS_SQL + r"""
SELECT date_trunc('second', ts) AS batch_start, word, count(*) AS count
FROM tok GROUP BY 1, 2
""")

# Every token counts in the 300 windows [end - 600 s, end) whose end, a
# multiple of 2 s, lies in (ts, ts + 600 s].
STREAM_SLIDING_WORD_COUNT_SQL = ("WITH " + TOKENS_SQL + r""",
pane AS (SELECT word, CAST(floor(epoch_us(ts) / 2000000) AS BIGINT) AS p, count(*) AS n
         FROM tok GROUP BY 1, 2),
ends AS (SELECT word, p + unnest(generate_series(1, 300)) AS e, n FROM pane)
SELECT to_timestamp(e * 2) AS window_end, word, sum(n)::BIGINT AS count
FROM ends GROUP BY e, word
""")
