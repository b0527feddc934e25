"""Jobs without an exact SQL statement: estimates within their stated error,
spectra against NumPy, rankings whose ties are open checked by score."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from tagreach.plans import profiles, streams, targeting


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def affinity(spark, folder):
    return [(r.user_id, r.ad_id, r.score) for r in targeting.affinity_matrix(spark, folder).collect()]


def test_tag_reach_within_five_percent(spark, folder):
    exact = Counter(r.tag for r in targeting.user_tag_extract(spark, folder).collect())
    est = {r.tag: r.users_est for r in targeting.approx_tag_reach(spark, folder).collect()}
    assert set(est) == set(exact)
    for tag, n in exact.items():
        assert abs(est[tag] - n) <= 0.05 * n


def test_ad_reach_within_five_percent(spark, folder, affinity):
    exact = Counter(a for _, a, s in affinity if s > 0)
    est = {r.ad_id: r.users_est for r in targeting.approx_ad_reach(spark, folder).collect()}
    assert set(est) == set(exact)
    for ad, n in exact.items():
        assert abs(est[ad] - n) <= 0.05 * n


def test_score_quantiles_within_rank_error(spark, folder, affinity):
    per_ad = defaultdict(list)
    for _, a, s in affinity:
        per_ad[a].append(s)
    rows = targeting.approx_score_quantiles(spark, folder).collect()
    assert {r.ad_id for r in rows} == set(per_ad)
    for r in rows:
        scores = sorted(per_ad[r.ad_id])
        n = len(scores)
        assert r.users == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * n)
            lo = sum(1 for s in scores if s < v) + 1      # ranks held by value v
            hi = sum(1 for s in scores if s <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_user_top_ads_scores_per_rank(spark, folder, affinity):
    per_user = defaultdict(list)
    for u, _, s in affinity:
        per_user[u].append(s)
    got = targeting.user_top_ads(spark, folder).collect()
    assert {r.user_id for r in got} == set(per_user)
    for r in got:
        assert r.score == sorted(per_user[r.user_id], reverse=True)[r["rank"] - 1]


def test_score_cells_render_the_latest_scores(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    want = {(r.user_id, r.ad_id): r.score
            for r in streams.live_profile_scoring(spark, folder).collect()}
    got = profiles.score_cells(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        assert r.row_key == r.user_id + r.ad_id and (r.family, r.qualifier) == ("cf", "value")
        text_value = bytes(r.value).decode()
        assert float(text_value) == want[(r.user_id, r.ad_id)]
        assert "E-" not in text_value
