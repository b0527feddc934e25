"""Jobs over ad impressions and clicks: response, delivered tags, click prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagreach.functions import utc_day
from tagreach.operators import activity, clicks, scoring
from tagreach.plans.targeting import TAG_WEIGHTS_SQL, _aw, _w
from tagreach.session import stored, work_dir
from tagreach.sources import Tables


def audience_response(spark: SparkSession, folder: str) -> DataFrame:
    """Does an ad's audience respond?  Its click rate against that of everyone else."""
    t = Tables(spark, folder)
    shown = activity.clicked_impressions(t.ad_impressions, t.ad_clicks)
    pairs = shown.select("user_id", "ad_id").distinct()
    return activity.response(activity.with_affinity(shown, scoring.scores_of(pairs, _w(t), _aw(t))))


AUDIENCE_RESPONSE_SQL = ("WITH " + TAG_WEIGHTS_SQL + r""",
shown AS (
  SELECT i.ad_id, coalesce(aff.score, 0) > 0 AS chosen,
         i.impression_id IN (SELECT impression_id FROM ad_clicks
                             WHERE impression_id IS NOT NULL) AS clicked
  FROM (SELECT DISTINCT * FROM ad_impressions) i
  LEFT JOIN aff ON aff.user_id = i.user_id AND aff.ad_id = i.ad_id)
SELECT ad_id, count(*) FILTER (chosen) AS audience_shown,
       count(*) FILTER (chosen AND clicked) AS audience_clicked,
       audience_clicked / nullif(audience_shown, 0) AS audience_rate,
       count(*) FILTER (NOT chosen) AS other_shown,
       count(*) FILTER (NOT chosen AND clicked) AS other_clicked,
       other_clicked / nullif(other_shown, 0) AS other_rate
FROM shown GROUP BY 1
""")


def delivery_tag_extract(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Tags of users from the ads shown to them, also saved as cells of the user store.

    The cells go to ``out``, by default a fresh folder of the shared storage.
    """
    t = Tables(spark, folder)
    counts = stored(activity.deliveries(t.ad_impressions, t.ad_tags, t.tag_dictionary),
                    "delivered_tags")
    activity.tag_count_cells(counts).write.parquet(
        out or f"{work_dir(spark, 'delivered_tag_cells')}/cells")
    return counts


DELIVERY_TAG_EXTRACT_SQL = r"""
SELECT i.user_id, a.tag, count(*) AS deliveries
FROM (SELECT DISTINCT impression_id, user_id, ad_id FROM ad_impressions
      WHERE user_id IS NOT NULL) i
JOIN (SELECT DISTINCT ad_id, tag FROM ad_tags
      WHERE weight IS NOT NULL AND tag IN (SELECT tag FROM tag_dictionary)) a ON a.ad_id = i.ad_id
GROUP BY 1, 2
"""


def click_prediction(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Chance of a click for every impression of the latest day, learnt from the days before.

    Clicks on or after the latest day play no part.  The model is saved to
    ``out``, by default a fresh folder of the shared storage.  Where earlier
    impressions were always or never clicked, their smoothed share is the chance.
    """
    t = Tables(spark, folder)
    day = t.ad_impressions.select(F.max(utc_day("ts"))).scalar()
    seen = t.ad_clicks.where(utc_day("ts") < day)
    shown = stored(activity.clicked_impressions(t.ad_impressions, seen).withColumn(
        "latest", utc_day("ts") == day), "impressions")
    earlier, latest = shown.where("NOT latest"), shown.where("latest")
    views, hits = earlier.agg(F.count(F.lit(1)), F.count_if("clicked")).first()
    if not views:
        return latest.select("impression_id", "user_id", "ad_id",
                             F.lit(0.5).alias("probability")).limit(0)
    base = (hits + 0.5) / (views + 1)
    if hits in (0, views):
        return latest.select("impression_id", "user_id", "ad_id", F.lit(base).alias("probability"))
    scores = stored(scoring.scores_of(shown.select("user_id", "ad_id").distinct(), _w(t), _aw(t)),
                    "affinity")
    rates = clicks.ad_click_rates(earlier)
    model = clicks.fit_click_model(clicks.click_features(earlier, scores, rates, base, True))
    model.save(out or f"{work_dir(spark, 'click_model')}/model")
    return clicks.click_probability(model, clicks.click_features(latest, scores, rates, base, False))
