"""What users do with the ads shown to them: impressions, clicks and click rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clicked_impressions(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Distinct impressions with ``clicked``: whether any click names them."""
    shown = impressions.select("impression_id", "user_id", "ad_id", "ts").distinct()
    hit = clicks.where(F.col("impression_id").isNotNull()).select("impression_id").distinct()
    return shown.join(hit.withColumn("_hit", F.lit(True)), "impression_id", "left").select(
        *shown.columns, F.coalesce("_hit", F.lit(False)).alias("clicked"))


def with_affinity(shown: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the affinity ``score`` of user and ad; 0.0 without a shared tag or a user.

    Counting rows per (user, ad) first would not help: users rarely see an ad twice.
    Impressions without a user skip the join, where they would meet in one task.
    """
    known = shown.where(F.col("user_id").isNotNull()).join(scores, ["user_id", "ad_id"], "left")
    unknown = shown.where(F.col("user_id").isNull()).withColumn("score", F.lit(0.0))
    return known.select(*shown.columns, F.coalesce("score", F.lit(0.0)).alias("score")).unionByName(
        unknown)


def response(shown: DataFrame) -> DataFrame:
    """Per ad, views, clicks and click rate of its audience (score above 0) and of all others."""
    def part(name: str, chosen: Column) -> list[Column]:
        return [F.count_if(chosen).alias(f"{name}_shown"),
                F.count_if(chosen & F.col("clicked")).alias(f"{name}_clicked")]

    counts = shown.groupBy("ad_id").agg(*part("audience", F.col("score") > 0),
                                        *part("other", F.col("score") <= 0))
    rate = lambda name: F.try_divide(f"{name}_clicked", f"{name}_shown").alias(f"{name}_rate")
    return counts.select("ad_id", "audience_shown", "audience_clicked", rate("audience"),
                         "other_shown", "other_clicked", rate("other"))


def deliveries(impressions: DataFrame, ad_tags: DataFrame, dictionary: DataFrame) -> DataFrame:
    """How many distinct impressions of ads with a tag each user had: (user_id, tag, deliveries).

    Impressions are first counted per user and ad, so the join with the tags
    multiplies counts and not impressions.
    """
    per_ad = (impressions.where(F.col("user_id").isNotNull())
              .select("impression_id", "user_id", "ad_id").distinct()
              .groupBy("user_id", "ad_id").agg(F.count(F.lit(1)).alias("n")))
    carried = (ad_tags.where(F.col("weight").isNotNull()).select("ad_id", "tag").distinct()
               .join(dictionary.select("tag"), "tag", "left_semi"))
    return per_ad.join(carried, "ad_id").groupBy("user_id", "tag").agg(
        F.sum("n").alias("deliveries"))


def tag_count_cells(counts: DataFrame) -> DataFrame:
    """Counts as cells of the user store: key user+tag, cf:total holds the count as text."""
    return counts.select(F.concat_ws("+", "user_id", "tag").alias("row_key"),
                         F.lit("cf").alias("family"), F.lit("total").alias("qualifier"),
                         F.col("deliveries").cast("string").cast("binary").alias("value"))
