"""Batch jobs over profile messages and the ad catalog, and the page-view counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagreach.functions import double_text
from tagreach.operators import counters as counter_ops
from tagreach.operators import profiles as prof
from tagreach.operators import scoring
from tagreach.operators.catalog import broadcast_if_small
from tagreach.plans.targeting import TAG_WEIGHTS_SQL, _aw, _w
from tagreach.session import spread, stored
from tagreach.sources import Tables

# Valid profile records and scorable ads, in SQL.
PROFILES_SQL = r"""
rec AS (SELECT DISTINCT ON (partition, "offset") * FROM profile_messages),
pf AS (SELECT partition, "offset", timestamp, decode(value) AS txt,
              string_split(decode(value), '|') AS parts FROM rec),
pc AS (SELECT *, parts[1] AS user_id, trim(parts[2]) AS s1, trim(parts[3]) AS s2 FROM pf),
pq AS (SELECT partition, "offset", txt, CASE
         WHEN txt IS NULL THEN 'null_value'
         WHEN len(parts) < 3 THEN 'too_few_fields'
         WHEN user_id = '' THEN 'empty_user'
         WHEN NOT regexp_full_match(s1, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
           OR NOT regexp_full_match(s2, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
           OR NOT isfinite(CAST(s1 AS DOUBLE)) OR NOT isfinite(CAST(s2 AS DOUBLE))
           THEN 'bad_number' END AS reason,
         user_id, s1, s2, timestamp FROM pc),
vp AS (SELECT user_id, CAST(s1 AS DOUBLE) AS f1, CAST(s2 AS DOUBLE) AS f2,
              partition, "offset", timestamp FROM pq WHERE reason IS NULL),
lp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
         ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn FROM vp) WHERE rn = 1),
ads AS (SELECT ad_id, features[1] AS w1, features[2] AS w2 FROM ad_catalog
        WHERE len(features) = 2 AND features[1] IS NOT NULL AND features[2] IS NOT NULL
          AND isfinite(features[1]) AND isfinite(features[2]))
"""


def profile_parse(spark: SparkSession, folder: str) -> DataFrame:
    return prof.parse_profiles(Tables(spark, folder).profile_messages)


PROFILE_PARSE_SQL = ("WITH " + PROFILES_SQL
                     + 'SELECT user_id, [f1, f2] AS features, partition, "offset", timestamp FROM vp')


def profile_message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return prof.profile_quarantine(Tables(spark, folder).profile_messages)


PROFILE_MESSAGE_QUARANTINE_SQL = ("WITH " + PROFILES_SQL + "SELECT partition, \"offset\", "
                                  "txt AS value, reason FROM pq WHERE reason IS NOT NULL")


def ad_catalog_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return prof.catalog_quarantine(Tables(spark, folder).ad_catalog)


AD_CATALOG_QUARANTINE_SQL = r"""
SELECT ad_id, CASE WHEN features IS NULL THEN 'no_features'
                   WHEN len(features) <> 2 THEN 'wrong_length'
                   WHEN list_count(features) <> 2
                     OR NOT isfinite(features[1]) OR NOT isfinite(features[2])
                     THEN 'bad_element' END AS reason
FROM ad_catalog WHERE reason IS NOT NULL
"""


def latest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's latest valid message scored against every scorable ad."""
    t = Tables(spark, folder)
    latest = prof.latest_profiles(prof.valid_profiles(t.profile_messages))
    return prof.score_against_ads(spread(latest), prof.scorable_ads(t.ad_catalog),
                                  ["user_id", "timestamp", "partition", "offset"])


LATEST_SCORES_SQL = ("WITH " + PROFILES_SQL + r"""
SELECT lp.user_id, ads.ad_id, lp.f1 * ads.w1 + lp.f2 * ads.w2 AS score,
       lp.partition, lp."offset", lp.timestamp AS msg_ts
FROM lp CROSS JOIN ads
""")


def score_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Latest live scores as export cells: row key user+ad, cf:value = score text."""
    s = latest_scores(spark, folder)
    return s.select("user_id", "ad_id", F.concat("user_id", "ad_id").alias("row_key"),
                    F.lit("cf").alias("family"), F.lit("value").alias("qualifier"),
                    double_text("score").cast("binary").alias("value"))


def counter_increment(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return counter_ops.increment_counters(t.pv_totals, t.pv_hits)


COUNTER_INCREMENT_SQL = r"""
WITH h AS (SELECT counter, count(DISTINCT hit_id) AS n FROM pv_hits
           WHERE counter IS NOT NULL GROUP BY 1)
SELECT coalesce(t.counter, h.counter) AS counter,
       CAST(coalesce(t.count, 0) + coalesce(h.n, 0) AS BIGINT) AS count
FROM pv_totals t FULL OUTER JOIN h ON h.counter = t.counter
"""


def site_daily_views(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per site and day: prior totals plus distinct new hits.

    Counter names ``pv:<site>:<yyyymmdd>`` are read trimmed and lower-cased,
    so ``"PV:S02:20260302"`` and ``"pv:s02:20260302 "`` add to the same site
    and day; names that do not parse are left out.  A retried hit (same
    hit_id) counts once.
    """
    t = Tables(spark, folder)
    return counter_ops.site_day_rollup(counter_ops.increment_counters(
        counter_ops.normalized(t.pv_totals), counter_ops.normalized(t.pv_hits)))


SITE_DAILY_VIEWS_SQL = r"""
WITH norm_totals AS (
  SELECT lower(trim(counter)) AS counter, count FROM pv_totals),
hits AS (
  SELECT lower(trim(counter)) AS counter, count(DISTINCT hit_id) AS count
  FROM pv_hits WHERE counter IS NOT NULL GROUP BY 1),
c AS (SELECT counter, sum(count) AS count
      FROM (SELECT * FROM norm_totals UNION ALL SELECT * FROM hits) GROUP BY 1),
p AS (SELECT split_part(counter, ':', 2) AS site,
             try_strptime(split_part(counter, ':', 3), '%Y%m%d')::DATE AS day, count
      FROM c WHERE regexp_full_match(counter, 'pv:[^:]+:[0-9]{8}'))
SELECT site, day, CAST(sum(count) AS BIGINT) AS views FROM p WHERE day IS NOT NULL GROUP BY 1, 2
"""


def live_vs_stored_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad, how far live profile scores sit from the same users' stored-tag affinity.

    Most pairs of user and ad share no tag, so their stored score is 0 and the
    difference is the live score itself.  Those are summed without building the
    pairs, and the pairs with a stored score then correct the sums.
    """
    t = Tables(spark, folder)
    w, aw = _w(t), _aw(t)
    latest = prof.latest_profiles(prof.valid_profiles(t.profile_messages))
    users = stored(latest.join(w.select("user_id").distinct(), "user_id", "left_semi").select(
        "user_id", "f1", "f2"), "drift")
    ads = prof.scorable_ads(t.ad_catalog).join(aw.select("ad_id").distinct(), "ad_id", "left_semi")
    live = F.col("f1") * F.col("w1") + F.col("f2") * F.col("w2")
    tagged = scoring.affinity(w, aw, users).join(
        broadcast_if_small(ads, scoring.MAX_BROADCAST_AD_WEIGHTS), "ad_id").groupBy("ad_id").agg(
        F.sum("score").alias("stored"),
        F.sum(F.abs(live - F.col("score")) - F.abs(live)).alias("apart"))
    mean = lambda total: total / F.col("users")
    return scoring.score_totals(users, ads).join(tagged, "ad_id", "left").select(
        "ad_id", "users", mean(F.col("total")).alias("mean_live"),
        mean(F.coalesce("stored", F.lit(0.0))).alias("mean_stored"),
        mean(F.col("total_abs") + F.coalesce("apart", F.lit(0.0))).alias("mean_abs_diff"))


LIVE_VS_STORED_DRIFT_SQL = ("WITH " + TAG_WEIGHTS_SQL + ", " + PROFILES_SQL + r""",
pairs AS (
  SELECT ads.ad_id, lp.f1 * ads.w1 + lp.f2 * ads.w2 AS live, coalesce(aff.score, 0.0) AS stored
  FROM lp CROSS JOIN ads LEFT JOIN aff ON aff.user_id = lp.user_id AND aff.ad_id = ads.ad_id
  WHERE lp.user_id IN (SELECT user_id FROM w) AND ads.ad_id IN (SELECT ad_id FROM aw))
SELECT ad_id, count(*) AS users, avg(live) AS mean_live, avg(stored) AS mean_stored,
       avg(abs(live - stored)) AS mean_abs_diff
FROM pairs GROUP BY 1
""")
