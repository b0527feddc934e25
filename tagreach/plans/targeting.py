"""Targeting jobs: from stored tag cells and the targeting log to audiences.

Every job takes the SparkSession and the folder holding the input tables and
returns a lazy DataFrame (jobs that must persist a table write it first).
Reference SQL (DuckDB dialect, tables as views under their own names) sits
beside the jobs it states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagreach.operators import scoring
from tagreach.operators import tags as tag_ops
from tagreach.session import stored, work_dir
from tagreach.sources import Tables

# The fixed ad of the audience job: it weighs the tag at dictionary position
# 6 by 8.0 and the tag at position 7 by 9.0, all other tags 0.
FLAGSHIP_AD = {6: 8.0, 7: 9.0}
AUDIENCE_SIZE = 3


def _w(t: Tables) -> DataFrame:
    return tag_ops.user_tag_weights(t.user_cells, t.tag_dictionary)


def _aw(t: Tables) -> DataFrame:
    return tag_ops.ad_tag_weights(t.ad_tags, t.tag_dictionary)


# W and AW in SQL: newest version per (user, tag), a finite number, a known tag.
TAG_WEIGHTS_SQL = r"""
tc AS (
  SELECT split_part(row_key, '+', 1) AS user_id, split_part(row_key, '+', 2) AS tag,
         value, version
  FROM user_cells WHERE family = 'cf' AND qualifier = 'total'),
tl AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, tag
                                 ORDER BY version DESC, value DESC) AS rn
    FROM tc WHERE tag <> '') WHERE rn = 1),
tw AS (
  SELECT user_id, tag, trim(decode(value)) AS txt, version FROM tl),
w AS (
  SELECT tw.user_id, tw.tag, d.idx, CAST(tw.txt AS DOUBLE) AS weight, tw.version
  FROM tw JOIN tag_dictionary d ON d.tag = tw.tag
  WHERE regexp_full_match(tw.txt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(CAST(tw.txt AS DOUBLE))),
aw AS (
  SELECT a.ad_id, a.tag, d.idx, a.weight FROM (
    SELECT *, row_number() OVER (PARTITION BY ad_id, tag ORDER BY seq DESC) AS rn
    FROM ad_tags WHERE weight IS NOT NULL) a
  JOIN tag_dictionary d ON d.tag = a.tag WHERE a.rn = 1),
aff AS (
  SELECT w.user_id, aw.ad_id, SUM(w.weight * aw.weight) AS score
  FROM w JOIN aw ON w.tag = aw.tag GROUP BY 1, 2)
"""


def user_tag_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Clean user tag weights: one row per (user_id, tag) with its version."""
    return _w(Tables(spark, folder)).select("user_id", "tag", "weight", "version")


USER_TAG_EXTRACT_SQL = "WITH " + TAG_WEIGHTS_SQL + "SELECT user_id, tag, weight, version FROM w"


def user_tag_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tag_ops.user_tag_quarantine(t.user_cells, t.tag_dictionary)


USER_TAG_QUARANTINE_SQL = r"""
WITH k AS (
  SELECT row_key,
         max_by(value, (version, value)) FILTER (WHERE qualifier = 'total') AS v,
         count(*) FILTER (WHERE qualifier = 'total') AS totals
  FROM user_cells WHERE family = 'cf' GROUP BY row_key),
c AS (
  SELECT row_key, split_part(row_key, '+', 2) AS tag, trim(decode(v)) AS txt, totals FROM k)
SELECT row_key, CASE
  WHEN totals = 0 THEN 'missing_total'
  WHEN tag = '' THEN 'bad_key'
  WHEN tag NOT IN (SELECT tag FROM tag_dictionary) THEN 'unknown_tag'
  WHEN NOT regexp_full_match(txt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
       OR NOT isfinite(CAST(txt AS DOUBLE)) THEN 'bad_number' END AS reason
FROM c WHERE reason IS NOT NULL
"""


def latest_weights(spark: SparkSession, folder: str) -> DataFrame:
    return tag_ops.latest_weights(Tables(spark, folder).ad_tags)


LATEST_WEIGHTS_SQL = r"""
SELECT ad_id, tag, weight, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY ad_id, tag ORDER BY seq DESC) AS rn
  FROM ad_tags WHERE weight IS NOT NULL) WHERE rn = 1
"""


def ad_tags_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tag_ops.ad_tags_quarantine(t.ad_tags, t.tag_dictionary)


AD_TAGS_QUARANTINE_SQL = r"""
SELECT seq, ad_id, tag, CASE
  WHEN weight IS NULL OR NOT isfinite(weight) THEN 'null_weight'
  WHEN tag NOT IN (SELECT tag FROM tag_dictionary) THEN 'unknown_tag' END AS reason
FROM (SELECT DISTINCT * FROM ad_tags) WHERE reason IS NOT NULL
"""


def dictionary_encode(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    pairs = t.ad_tags.select("ad_id", "tag").distinct()
    return tag_ops.dictionary_encode(pairs, "tag", t.tag_dictionary).select("ad_id", "tag", "idx")


DICTIONARY_ENCODE_SQL = r"""
SELECT p.ad_id, p.tag, d.idx
FROM (SELECT DISTINCT ad_id, tag FROM ad_tags) p LEFT JOIN tag_dictionary d ON d.tag = p.tag
"""


def user_tag_lists(spark: SparkSession, folder: str) -> DataFrame:
    return tag_ops.user_tag_lists(_w(Tables(spark, folder)))


USER_TAG_LISTS_SQL = ("WITH " + TAG_WEIGHTS_SQL + r"""
SELECT user_id, list({'tag': tag, 'weight': weight} ORDER BY tag) AS tags
FROM w GROUP BY user_id
""")


def user_vectors(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tag_ops.vectors(_w(t), t.tag_dictionary, "user_id")


USER_VECTORS_SQL = ("WITH " + TAG_WEIGHTS_SQL + r"""
SELECT u.user_id, list(coalesce(w.weight, 0.0) ORDER BY d.idx) AS vector
FROM (SELECT DISTINCT user_id FROM w) u CROSS JOIN tag_dictionary d
LEFT JOIN w ON w.user_id = u.user_id AND w.idx = d.idx
GROUP BY u.user_id
""")


def ad_vectors(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    ads = t.ad_tags.select("ad_id").distinct()
    return tag_ops.vectors_over(ads, _aw(t), t.tag_dictionary, "ad_id")


AD_VECTORS_SQL = ("WITH " + TAG_WEIGHTS_SQL + r"""
SELECT a.ad_id, list(coalesce(aw.weight, 0.0) ORDER BY d.idx) AS vector
FROM (SELECT DISTINCT ad_id FROM ad_tags) a CROSS JOIN tag_dictionary d
LEFT JOIN aw ON aw.ad_id = a.ad_id AND aw.idx = d.idx
GROUP BY a.ad_id
""")


def matrix_from_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Members-by-tags matrix over declared users; members without tags get zeros."""
    t = Tables(spark, folder)
    members = t.members.select("user_id")
    w = _w(t).join(members, "user_id", "left_semi")
    return tag_ops.vectors_over(members, w, t.tag_dictionary, "user_id")


MATRIX_FROM_TRIPLES_SQL = ("WITH " + TAG_WEIGHTS_SQL + r"""
SELECT m.user_id, list(coalesce(w.weight, 0.0) ORDER BY d.idx) AS vector
FROM members m CROSS JOIN tag_dictionary d
LEFT JOIN w ON w.user_id = m.user_id AND w.idx = d.idx
GROUP BY m.user_id
""")


def cold_members(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tag_ops.cold_members(t.members, _w(t))


COLD_MEMBERS_SQL = ("WITH " + TAG_WEIGHTS_SQL
                    + "SELECT user_id, signup_at FROM members "
                      "WHERE user_id NOT IN (SELECT user_id FROM w)")


def orphan_tag_users(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tag_ops.orphan_tag_users(t.members, _w(t))


ORPHAN_TAG_USERS_SQL = ("WITH " + TAG_WEIGHTS_SQL
                        + "SELECT user_id, count(*) AS tags FROM w "
                          "WHERE user_id NOT IN (SELECT user_id FROM members) GROUP BY 1")


def tag_popularity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tag_ops.tag_popularity(_w(t), _aw(t), t.tag_dictionary)


TAG_POPULARITY_SQL = ("WITH " + TAG_WEIGHTS_SQL + r"""
SELECT d.tag, d.idx,
       (SELECT count(*) FROM w WHERE w.tag = d.tag) AS users,
       coalesce((SELECT sum(weight) FROM w WHERE w.tag = d.tag), 0.0) AS weight_sum,
       (SELECT count(*) FROM aw WHERE aw.tag = d.tag) AS ads
FROM tag_dictionary d
""")


# ---------------------------------------------------------------- audiences

def audience_score(spark: SparkSession, folder: str,
                   ad: dict[int, float] = FLAGSHIP_AD) -> DataFrame:
    """Every tagged user's score against one fixed ad, zeros included."""
    t = Tables(spark, folder)
    return scoring.audience_score(_w(t), scoring.fixed_ad(t.tag_dictionary, ad))


AUDIENCE_SCORE_SQL = ("WITH " + TAG_WEIGHTS_SQL + r""",
ad AS (SELECT tag, CASE idx WHEN 6 THEN 8.0 WHEN 7 THEN 9.0 END AS aw
       FROM tag_dictionary WHERE idx IN (6, 7))
SELECT w.user_id, CAST(SUM(w.weight * coalesce(ad.aw, 0.0)) AS DOUBLE) AS score
FROM w LEFT JOIN ad ON ad.tag = w.tag GROUP BY 1
""")


def ad_audience(spark: SparkSession, folder: str, ad: dict[int, float] = FLAGSHIP_AD,
                n: int = AUDIENCE_SIZE) -> DataFrame:
    """Flagship: the n users one ad should reach, from stored tag cells.

    One lazy plan: scan of the tag cells (family and column filters pushed to
    Parquet), broadcast semi-join with the dictionary, newest version per
    pair, broadcast join with the ad, partial and final sum, and a
    TakeOrderedAndProject for the top n.  Ties go to the larger user id.
    """
    scores = audience_score(spark, folder, ad)
    best = scoring.top_n(scores, n, [F.desc("score"), F.desc("user_id")])
    return best.select(F.col("rank").cast("int").alias("rank"), "user_id", "score")


AD_AUDIENCE_SQL = ("WITH " + TAG_WEIGHTS_SQL + r""",
ad AS (SELECT tag, CASE idx WHEN 6 THEN 8.0 WHEN 7 THEN 9.0 END AS aw
       FROM tag_dictionary WHERE idx IN (6, 7)),
s AS (SELECT w.user_id, CAST(SUM(w.weight * coalesce(ad.aw, 0.0)) AS DOUBLE) AS score
      FROM w LEFT JOIN ad ON ad.tag = w.tag GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY score DESC, user_id DESC) AS INTEGER) AS rank,
       user_id, score
FROM s ORDER BY score DESC, user_id DESC LIMIT 3
""")


def affinity_matrix(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return scoring.affinity(_w(t), _aw(t))


AFFINITY_MATRIX_SQL = "WITH " + TAG_WEIGHTS_SQL + "SELECT user_id, ad_id, score FROM aff"


def audience_top_n(spark: SparkSession, folder: str, n: int = AUDIENCE_SIZE) -> DataFrame:
    """For every ad, the users with the highest affinity; most others are never scored."""
    t = Tables(spark, folder)
    ranked = scoring.best_users(stored(_w(t), "tag_weights"), stored(_aw(t), "ad_weights"), n)
    return ranked.select("ad_id", F.col("rank").cast("int").alias("rank"), "user_id", "score")


AUDIENCE_TOP_N_SQL = ("WITH " + TAG_WEIGHTS_SQL + r"""
SELECT ad_id, rank, user_id, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ad_id ORDER BY score DESC, user_id DESC)
                 AS INTEGER) AS rank FROM aff) WHERE rank <= 3
""")


def ad_cosine_audience(spark: SparkSession, folder: str, n: int = AUDIENCE_SIZE) -> DataFrame:
    """Per ad, the users closest to it by cosine, however heavy their weights are."""
    t = Tables(spark, folder)
    ranked = scoring.closest_users(_w(t), _aw(t), n)
    return ranked.select("ad_id", F.col("rank").cast("int").alias("rank"), "user_id", "cosine")


AD_COSINE_AUDIENCE_SQL = ("WITH " + TAG_WEIGHTS_SQL + r""",
cosines AS (
  SELECT aff.ad_id, aff.user_id, round(aff.score / (u.norm * a.norm), 9) AS cosine
  FROM aff JOIN (SELECT user_id, sqrt(sum(weight * weight)) AS norm FROM w GROUP BY 1) u
         ON u.user_id = aff.user_id
       JOIN (SELECT ad_id, sqrt(sum(weight * weight)) AS norm FROM aw GROUP BY 1) a
         ON a.ad_id = aff.ad_id
  WHERE u.norm > 0 AND a.norm > 0)
SELECT ad_id, rank, user_id, cosine FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ad_id ORDER BY cosine DESC, user_id DESC)
                 AS INTEGER) AS rank FROM cosines) WHERE rank <= 3
""")


def user_top_ads(spark: SparkSession, folder: str, n: int = AUDIENCE_SIZE) -> DataFrame:
    t = Tables(spark, folder)
    ranked = scoring.best_ads(_w(t), _aw(t), n)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "ad_id", "score")


def ad_reach(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    aw = _aw(t)
    return scoring.ad_reach(scoring.affinity(_w(t), aw), aw)


AD_REACH_SQL = ("WITH " + TAG_WEIGHTS_SQL + r"""
SELECT a.ad_id, count(aff.user_id) FILTER (WHERE aff.score > 0) AS users,
       coalesce(sum(aff.score), 0.0) AS total_score, max(aff.score) AS max_score
FROM (SELECT DISTINCT ad_id FROM aw) a LEFT JOIN aff ON aff.ad_id = a.ad_id GROUP BY 1
""")


def ad_user_matrix(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every ad of the targeting log against every member, written as a table.

    The table is written to ``out`` (a fresh folder under the checkpoint
    folder by default) and read back.
    """
    t = Tables(spark, folder)
    scores = scoring.dense_scores(t.members, _w(t), _aw(t), t.ad_tags)
    path = out or f"{work_dir(spark, 'ad_user_matrix')}/scores"
    scores.write.mode("overwrite").parquet(path)
    return spark.read.schema(scores.schema).parquet(path)


AD_USER_MATRIX_SQL = ("WITH " + TAG_WEIGHTS_SQL + r"""
SELECT a.ad_id, m.user_id, coalesce(aff.score, 0.0) AS score
FROM (SELECT DISTINCT ad_id FROM ad_tags) a CROSS JOIN members m
LEFT JOIN aff ON aff.ad_id = a.ad_id AND aff.user_id = m.user_id
""")


# ---------------------------------------------------------------- estimates

def approx_tag_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Users per tag.  Users and tags are paired once, so a plain count is exact and cheapest."""
    return _w(Tables(spark, folder)).groupBy("tag").agg(
        F.count("*").cast("double").alias("users_est"))


def approx_ad_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Users with a positive score per ad.  Each pair is scored once, so a plain count is exact."""
    t = Tables(spark, folder)
    aff = scoring.affinity(_w(t), _aw(t)).where(F.col("score") > 0)
    return aff.groupBy("ad_id").agg(F.count("*").cast("double").alias("users_est"))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad: users sharing a tag, and p50, p90 and p99 of their scores.

    Scores are counted by size first, which makes the quantiles exact and needs no
    summary per ad.
    """
    t = Tables(spark, folder)
    scores = scoring.affinity(stored(_w(t), "tag_weights"), _aw(t))
    return scoring.quantiles(scores, {"p50": 0.5, "p90": 0.9, "p99": 0.99})


# ---------------------------------------------------------------- regions

def ad_city_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad and member city, the members it reaches (score above 0) and their total score.

    Cities are compared trimmed and lower-cased; members without a city form
    one group with a null city.  Cities are joined to users before these meet
    the ads, and the count per (ad, city) is combined before its shuffle,
    however many members one city holds.
    """
    t = Tables(spark, folder)
    cities = t.members.select("user_id", F.lower(F.trim("city")).alias("city"))
    return (scoring.affinity(_w(t), _aw(t), cities).where(F.col("score") > 0)
            .groupBy("ad_id", "city")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("score").alias("total_score")))


AD_CITY_REACH_SQL = ("WITH " + TAG_WEIGHTS_SQL + r"""
SELECT aff.ad_id, lower(trim(m.city)) AS city, count(*) AS users, sum(aff.score) AS total_score
FROM aff JOIN members m ON m.user_id = aff.user_id
WHERE aff.score > 0
GROUP BY 1, 2
""")
