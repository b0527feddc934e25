"""Predicting whether a user clicks an ad, from what earlier impressions led to."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagreach.operators.activity import with_affinity

# Impressions that the overall click rate counts as, next to an ad's own.
PRIOR_VIEWS = 200.0
FEATURES = ["ad_logit", "affinity", "shares_tag", "signed_in"]


def ad_click_rates(earlier: DataFrame) -> DataFrame:
    """Per ad, views and clicks in ``earlier`` impressions."""
    return earlier.groupBy("ad_id").agg(F.count(F.lit(1)).alias("ad_views"),
                                        F.count_if("clicked").alias("ad_clicks"))


def click_features(shown: DataFrame, scores: DataFrame, rates: DataFrame,
                   base_rate: float, own_click: bool) -> DataFrame:
    """Features of every impression.

    With ``own_click`` the impressions are those that ``rates`` were counted on;
    each one's own outcome is then taken out of its ad's rate, so that no label
    leaks into the features.
    """
    own = F.lit(1 if own_click else 0)
    views = F.coalesce("ad_views", own) - own
    clicks = F.coalesce("ad_clicks", F.lit(0)) - own * F.col("clicked").cast("int")
    rate = (clicks + PRIOR_VIEWS * base_rate) / (views + PRIOR_VIEWS)
    joined = with_affinity(shown, scores).join(
        rates, "ad_id", "left")
    return joined.select(
        "impression_id", "user_id", "ad_id", F.col("clicked").cast("double").alias("label"),
        F.ln(rate / (1 - rate)).alias("ad_logit"),
        F.ln(1 + F.greatest("score", F.lit(0.0))).alias("affinity"),
        (F.col("score") > 0).cast("double").alias("shares_tag"),
        F.col("user_id").isNotNull().cast("double").alias("signed_in"))


def fit_click_model(features: DataFrame) -> PipelineModel:
    """Logistic regression over the click features, fitted on all rows given."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(regParam=1e-4, maxIter=50)]).fit(features)


def click_probability(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Chance of a click for every impression, strictly between 0 and 1."""
    chance = vector_to_array("probability")[1]
    return model.transform(features).select(
        "impression_id", "user_id", "ad_id",
        F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), chance)).alias("probability"))
