"""Tag weights, dense vectors, scoring and audiences against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagreach.operators import scoring
from tagreach.operators import tags as tag_ops

DICT = [("sport", 0, "x"), ("travel", 1, "x"), ("food", 2, "x"), ("auto", 3, "x")]


def dictionary(spark):
    return spark.createDataFrame(DICT, "tag string, idx bigint, category string")


def cells(spark, rows):
    return spark.createDataFrame(
        [(k, f, q, None if v is None else v.encode(), ver) for k, f, q, v, ver in rows],
        "row_key string, family string, qualifier string, value binary, version bigint")


# Made-up store rows covering every way a tag cell can fail.
ODD_CELLS = [
    ("u1+sport", "cf", "total", "3", 1),
    ("u1+sport", "cf", "total", "5", 2),        # newer version wins
    ("u1+travel", "cf", "total", " 7 ", 1),     # padded number
    ("u1+travel", "cf", "total", " 7 ", 1),     # exact repeat
    ("u2+sport", "cf", "total", "2", 4),
    ("u2+sport", "cf", "total", "9", 4),        # tie: bytewise larger value wins
    ("u2+food+web", "cf", "total", "7.0", 1),   # extra key part ignored
    ("u2+Food", "cf", "total", "1", 1),         # upper-cased tag is unknown
    ("u3+auto", "cf", "total", "NaN", 1),       # not a finite number
    ("u3+sport", "cf", "total", "x", 1),
    ("u3+travel", "cf", "total", "", 1),
    ("u3+food", "cf", "first_seen", "2026", 1),  # no total
    ("u4", "cf", "total", "5", 1),              # key without a tag
    ("u4+", "cf", "total", "5", 1),
    ("u5+auto", "cf", "total", "4", 1),
    ("u5+auto", "info", "total", "8", 9),       # other family
]


def test_user_tag_weights_keep_newest_valid_pairs(spark):
    w = tag_ops.user_tag_weights(cells(spark, ODD_CELLS), dictionary(spark))
    got = sorted((r.user_id, r.tag, r.weight) for r in w.collect())
    assert got == [("u1", "sport", 5.0), ("u1", "travel", 7.0), ("u2", "food", 7.0),
                   ("u2", "sport", 9.0), ("u5", "auto", 4.0)]


def test_user_tag_quarantine_gives_reasons(spark):
    q = tag_ops.user_tag_quarantine(cells(spark, ODD_CELLS), dictionary(spark))
    got = {r.row_key: r.reason for r in q.collect()}
    assert got == {"u2+Food": "unknown_tag", "u3+auto": "bad_number", "u3+sport": "bad_number",
                   "u3+travel": "bad_number", "u3+food": "missing_total", "u4": "bad_key",
                   "u4+": "bad_key"}


def test_latest_weights_take_the_last_assignment(spark):
    ad_tags = spark.createDataFrame([
        ("a1", "sport", 3.0, 1), ("a1", "sport", 5.0, 4), ("a1", "sport", 5.0, 4),
        ("a1", "travel", 2.0, 2), ("a1", "travel", None, 9), ("a2", "SPORT", 1.0, 3),
        ("a2", "food", 6.0, 5)], "ad_id string, tag string, weight double, seq bigint")
    got = sorted((r.ad_id, r.tag, r.weight) for r in tag_ops.latest_weights(ad_tags).collect())
    assert got == [("a1", "sport", 5.0), ("a1", "travel", 2.0), ("a2", "SPORT", 1.0),
                   ("a2", "food", 6.0)]
    aw = tag_ops.ad_tag_weights(ad_tags, dictionary(spark))
    assert sorted((r.ad_id, r.tag) for r in aw.collect()) == [
        ("a1", "sport"), ("a1", "travel"), ("a2", "food")]
    q = tag_ops.ad_tags_quarantine(ad_tags, dictionary(spark))
    assert sorted((r.seq, r.reason) for r in q.collect()) == [(3, "unknown_tag"),
                                                              (9, "null_weight")]


def _random_weights(seed, users=40, ads=6, tags=4):
    rnd = random.Random(seed)
    w = {(f"u{u}", t): float(rnd.randint(1, 9)) for u in range(users) for t in range(tags)
         if rnd.random() < 0.4}
    w[("u7", 0)] = 3.0                           # a user holding many tags
    for t in range(tags):
        w[("u7", t)] = float(rnd.randint(1, 9))
    aw = {(f"ad{a}", t): float(rnd.randint(1, 9)) for a in range(ads) for t in range(tags)
          if rnd.random() < 0.5}
    return w, aw


def _frames(spark, w, aw):
    names = [d[0] for d in DICT]
    wdf = spark.createDataFrame([(u, names[t], t, x) for (u, t), x in w.items()],
                                "user_id string, tag string, idx bigint, weight double")
    adf = spark.createDataFrame([(a, names[t], t, x) for (a, t), x in aw.items()],
                                "ad_id string, tag string, idx bigint, weight double")
    return wdf, adf


def test_affinity_equals_dense_product(spark):
    w, aw = _random_weights(1)
    users = sorted({u for u, _ in w})
    ads = sorted({a for a, _ in aw})
    u_m = np.zeros((len(users), 4))
    a_m = np.zeros((4, len(ads)))
    for (u, t), x in w.items():
        u_m[users.index(u), t] = x
    for (a, t), x in aw.items():
        a_m[t, ads.index(a)] = x
    dense = u_m @ a_m
    wdf, adf = _frames(spark, w, aw)
    got = {(r.user_id, r.ad_id): r.score for r in scoring.affinity(wdf, adf).collect()}
    shares = {(u, a) for (u, t) in w for (a, t2) in aw if t == t2}
    assert set(got) == shares
    for (u, a), s in got.items():
        assert s == dense[users.index(u), ads.index(a)]


def test_top_n_breaks_ties_towards_the_larger_id(spark):
    scores = spark.createDataFrame(
        [("u1", 5.0), ("u9", 5.0), ("u10", 5.0), ("u2", 7.0), ("u3", 0.0)],
        "user_id string, score double")
    best = scoring.top_n(scores, 3, [F.desc("score"), F.desc("user_id")]).collect()
    assert [(r.rank, r.user_id) for r in best] == [(1, "u2"), (2, "u9"), (3, "u10")]


def test_audience_top_n_per_ad_matches_brute_force(spark):
    w, aw = _random_weights(2)
    wdf, adf = _frames(spark, w, aw)
    ranked = scoring.top_n_per_group(scoring.affinity(wdf, adf), "ad_id", 3,
                                     [F.desc("score"), F.desc("user_id")])
    got = sorted((r.ad_id, r.rank, r.user_id, r.score) for r in ranked.collect())
    per_ad = defaultdict(lambda: defaultdict(float))
    for (u, t), x in w.items():
        for (a, t2), y in aw.items():
            if t == t2:
                per_ad[a][u] += x * y
    want = []
    for a, us in per_ad.items():
        order = sorted(us.items(), key=lambda kv: (kv[1], kv[0]), reverse=True)[:3]
        want += [(a, i + 1, u, s) for i, (u, s) in enumerate(order)]
    assert got == sorted(want)


def test_dense_scores_fill_zeros_for_every_member_and_ad(spark):
    w, aw = _random_weights(3, users=12, ads=5)
    wdf, adf = _frames(spark, w, aw)
    members = spark.createDataFrame([(f"u{i}",) for i in range(15)] + [("u99",)],
                                    "user_id string")
    ad_ids = adf.select("ad_id").union(spark.createDataFrame([("ad_none",)], "ad_id string"))
    got = {(r.ad_id, r.user_id): r.score
           for r in scoring.dense_scores(members, wdf, adf, ad_ids).collect()}
    ads = {r.ad_id for r in ad_ids.collect()}
    assert len(got) == len(ads) * 16
    for (a, u), s in got.items():
        want = sum(x * aw.get((a, t), 0.0) for (uu, t), x in w.items() if uu == u)
        assert s == want


def test_vectors_are_dense_in_dictionary_order(spark):
    w, _ = _random_weights(4, users=8)
    wdf, _ = _frames(spark, w, {("ad0", 0): 1.0})
    d = dictionary(spark)
    got = {r.user_id: r.vector for r in tag_ops.vectors(wdf, d).collect()}
    for u, vec in got.items():
        assert vec == [w.get((u, t), 0.0) for t in range(4)]
    keys = spark.createDataFrame([("u0",), ("nobody",)], "user_id string")
    over = {r.user_id: r.vector for r in tag_ops.vectors_over(keys, wdf, d).collect()}
    assert over["nobody"] == [0.0] * 4 and set(over) == {"u0", "nobody"}


@pytest.mark.parametrize("negative", [False, True])
def test_best_users_equal_the_best_of_all_scores(spark, negative):
    r = np.random.default_rng(5)
    tags = [f"t{i}" for i in range(30)]
    low = -20 if negative else 1
    w = [(f"u{u}", t, float(round(r.exponential(8)) + (low if negative and r.random() < 0.3 else 1)))
         for u in range(1500) for t in r.choice(tags, 4, replace=False)]
    w += [("hot", t, 9.0) for t in tags]
    aw = [(f"ad{a}", t, float(r.integers(low, 11))) for a in range(25)
          for t in r.choice(tags, 5, replace=False)]
    aw += [("rare", "t99", 1.0), ("zero", "t1", 0.0), ("bad", "t2", -3.0)]
    weights = spark.createDataFrame([*w, ("only", "t99", 2.0)], "user_id string, tag string, weight double")
    ads = spark.createDataFrame(aw, "ad_id string, tag string, weight double")
    scores = scoring.affinity(weights, ads)
    want = scoring.top_n_per_group(scores, "ad_id", 3, [F.desc("score"), F.desc("user_id")])
    columns = ["ad_id", "rank", "user_id", "score"]
    got = scoring.best_users(weights, ads, 3).select(columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(columns).collect()))
    usual = F.col("ad_id").startswith("ad")
    if not negative:
        assert scoring.contenders(weights, ads, 3).where(usual).count() < scores.where(usual).count() / 4
    assert scoring.best_users(weights.limit(0), ads, 3).count() == 0
