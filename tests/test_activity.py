"""Responses to ads and click prediction on small made-up impressions."""

from __future__ import annotations

import pytest

from tagreach.operators import activity, clicks


def _shown(spark):
    impressions = spark.createDataFrame(
        [(1, "u1", "ad1"), (1, "u1", "ad1"), (2, "u2", "ad1"), (3, None, "ad1"), (4, "u1", "ad2")],
        "impression_id long, user_id string, ad_id string").selectExpr(
        "*", "timestamp_seconds(impression_id) AS ts")
    hits = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, None), (5, 99)],
                                 "click_id long, impression_id long")
    return activity.clicked_impressions(impressions, hits)


def test_response_of_an_audience_and_of_the_rest(spark):
    scores = spark.createDataFrame([("u1", "ad1", 5.0), ("u2", "ad1", 0.0)],
                                   "user_id string, ad_id string, score double")
    got = {r["ad_id"]: tuple(r)[1:] for r in activity.response(
        activity.with_affinity(_shown(spark), scores)).collect()}
    assert got == {"ad1": (1, 1, 1.0, 2, 1, 0.5), "ad2": (0, 0, None, 1, 0, 0.0)}


def test_deliveries_count_impressions_per_tag(spark):
    tags = spark.createDataFrame(
        [("ad1", "a", 1.0), ("ad1", "a", 2.0), ("ad1", "b", None), ("ad2", "a", 1.0), ("ad2", "x", 1.0)],
        "ad_id string, tag string, weight double")
    counts = activity.deliveries(_shown(spark), tags, spark.createDataFrame([("a",), ("b",)], "tag string"))
    assert {tuple(r) for r in counts.collect()} == {("u1", "a", 2), ("u2", "a", 1)}
    assert {(r["row_key"], bytes(r["value"])) for r in activity.tag_count_cells(counts).collect()} == {
        ("u1+a", b"2"), ("u2+a", b"1")}


def test_clicks_on_loved_ads_are_expected(spark):
    """Every third impression with a shared tag is clicked, and every thirtieth without."""
    shown = spark.range(3000).selectExpr(
        "id AS impression_id", "concat('u', id % 100) AS user_id", "concat('ad', id % 7) AS ad_id",
        "id % (CASE WHEN id % 100 < 50 THEN 3 ELSE 30 END) = 0 AS clicked")
    scores = shown.where("CAST(substr(user_id, 2) AS int) < 50").selectExpr(
        "user_id", "ad_id", "10.0D AS score").distinct()
    rates = clicks.ad_click_rates(shown)
    model = clicks.fit_click_model(clicks.click_features(shown, scores, rates, 0.18, True))
    found = clicks.click_probability(model, clicks.click_features(shown, scores, rates, 0.18, False))
    mean = {r["loved"]: r["p"] for r in found.selectExpr(
        "CAST(substr(user_id, 2) AS int) < 50 AS loved", "probability").groupBy("loved").agg(
        {"probability": "avg"}).toDF("loved", "p").collect()}
    assert mean[True] == pytest.approx(1 / 3, abs=0.05) and mean[False] < 0.1
