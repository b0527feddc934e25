"""Scores made user by user: against brute force, and without a row per score in any shuffle."""

import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagreach.operators import activity, products, scoring
from tagreach.plans import activity as activity_jobs
from tagreach.plans import profiles, targeting


@pytest.fixture(scope="module")
def tables(spark):
    r = np.random.default_rng(9)
    tags = [f"t{i}" for i in range(12)]
    w = [(f"u{u}", str(t), float(r.integers(-3, 6))) for u in range(300)
         for t in r.choice(tags, 3, replace=False)]
    aw = [(f"ad{a}", str(t), float(r.integers(-2, 5))) for a in range(20)
          for t in r.choice(tags, 3, replace=False)]
    scores = defaultdict(float)
    for user, tag, x in w:
        for ad, other, y in aw:
            if tag == other:
                scores[user, ad] += x * y
    return (spark.createDataFrame(w, "user_id string, tag string, weight double"),
            spark.createDataFrame(aw, "ad_id string, tag string, weight double"), w, aw, dict(scores))


def _norms(rows):
    out = defaultdict(float)
    for key, _, x in rows:
        out[key] += x * x
    return {key: math.sqrt(x) for key, x in out.items()}


@pytest.mark.parametrize("most", [products.MAX_AD_WEIGHTS, 10])
def test_best_of_users_and_ads_equal_brute_force(tables, monkeypatch, most):
    monkeypatch.setattr(products, "MAX_AD_WEIGHTS", most)
    weights, ads, w, aw, scores = tables
    per_user, per_ad, users, lengths = defaultdict(list), defaultdict(list), _norms(w), _norms(aw)
    for (user, ad), score in scores.items():
        per_user[user].append((-score, ad))
        if users[user] and lengths[ad]:
            per_ad[ad].append((round(score / (users[user] * lengths[ad]), 9), user))
    got = scoring.best_ads(weights, ads, 3).select("user_id", "rank", "ad_id", "score").collect()
    assert sorted(map(tuple, got)) == sorted(
        (user, i, ad, -score) for user, all_ads in per_user.items()
        for i, (score, ad) in enumerate(sorted(all_ads)[:3], 1))
    got = scoring.closest_users(weights, ads, 3).select("ad_id", "rank", "user_id", "cosine").collect()
    assert sorted(map(tuple, got)) == sorted(
        (ad, i, user, cosine) for ad, all_users in per_ad.items()
        for i, (cosine, user) in enumerate(sorted(all_users, reverse=True)[:3], 1))


def test_quantiles_are_exact(tables):
    weights, ads, _, _, scores = tables
    per_ad = defaultdict(list)
    for (_, ad), score in scores.items():
        per_ad[ad].append(score)
    got = scoring.quantiles(scoring.affinity(weights, ads), {"low": 0.1, "mid": 0.5, "high": 0.99}).collect()
    assert sorted(map(tuple, got)) == sorted(
        (ad, len(s), *(sorted(s)[math.ceil(q * len(s)) - 1] for q in (0.1, 0.5, 0.99)))
        for ad, s in per_ad.items())


def test_columns_of_users_travel_with_their_scores(spark, tables):
    weights, ads, _, _, scores = tables
    cities = spark.createDataFrame([("u1", "a"), ("u2", None), ("nobody", "b")], "user_id string, city string")
    got = sorted(map(tuple, scoring.affinity(weights, ads, cities).collect()), key=str)
    assert got == sorted(((u, {"u1": "a", "u2": None}[u], ad, s) for (u, ad), s in scores.items()
                          if u in ("u1", "u2")), key=str)


def test_scores_of_given_pairs(spark, tables):
    weights, ads, _, _, scores = tables
    pairs = [("u1", "ad1"), ("u2", "ad5"), ("nobody", "ad1"), (None, "ad1")]
    shown = spark.createDataFrame(pairs, "user_id string, ad_id string")
    got = activity.with_affinity(shown, scoring.scores_of(shown, weights, ads)).collect()
    assert {(r.user_id, r.ad_id): r.score for r in got} == {p: scores.get(p, 0.0) for p in pairs}


def test_each_task_keeps_few_of_the_users_of_an_ad():
    values = np.array([[1.0, 2.0], [3.0, 2.0], [3.0, 2.0], [3.0, np.nan], [0.0, 9.0]])
    among = np.array([[1, 1], [1, 1], [1, 1], [1, 1], [1, 0]], bool)
    assert products.leading(values, among, 2).tolist() == [
        [False, True], [True, False], [True, False], [False, True], [False, False]]


@pytest.mark.parametrize("job", [
    targeting.affinity_matrix, targeting.ad_reach, targeting.approx_ad_reach, targeting.ad_city_reach,
    targeting.ad_cosine_audience, targeting.user_top_ads, targeting.approx_score_quantiles,
    profiles.live_vs_stored_drift, activity_jobs.audience_response])
def test_no_aggregate_holds_a_row_per_user_and_ad(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    sums = re.findall(r"Aggregate\(keys=\[user_id#\d+, ad_id#\d+\], functions=\[[^\]]*sum", plan)
    assert not sums


def test_full_matrix_is_made_without_lists_of_ads(tables):
    weights, ads, _, _, scores = tables
    members = weights.select("user_id").distinct()
    found = scoring.dense_scores(members, weights, ads, ads)
    assert "BroadcastNestedLoopJoin" not in found._jdf.queryExecution().toString()
    assert found.where(F.col("score") != 0).count() == sum(s != 0 for s in scores.values())
    assert found.count() == 300 * 20
