"""Users that can be among the best of an ad, and the live audience found from them."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tagreach.operators import fronts, scoring


def _best(rows: pd.DataFrame, w1: float, w2: float, n: int) -> list[str]:
    scored = rows.assign(score=rows["f1"] * w1 + rows["f2"] * w2)
    return scored.sort_values(["score", "user_id"], ascending=False)["user_id"].head(n).tolist()


SHAPES = {
    "grid": lambda r, k: r.integers(0, 6, (k, 2)).astype(float),
    "tenths": lambda r, k: r.integers(0, 200, (k, 2)) / 10,
    "cloud": lambda r, k: r.normal(0, 1e6, (k, 2)),
    "line": lambda r, k: np.outer(r.integers(-9, 9, k) / 10, [1.0, 0.3]),
    "point": lambda r, k: np.zeros((k, 2)),
}


@pytest.mark.parametrize("shape", SHAPES)
@pytest.mark.parametrize("size", [1, 2, 5, 400])
def test_the_best_of_any_ad_are_in_the_front(shape, size):
    r = np.random.default_rng(size)
    points = SHAPES[shape](r, size)
    rows = pd.DataFrame({"user_id": [f"u{i}" for i in r.permutation(size)],
                         "f1": points[:, 0], "f2": points[:, 1]})
    some = fronts.front(rows, 3)
    for w1, w2 in [(0, 0), (1, 0), (0, -1), (3, 7), (-2, 0.1), (1, -1), (0.3, -1),
                   *r.normal(0, 1, (200, 2)), *r.integers(-10, 10, (100, 2))]:
        assert _best(some, w1, w2, 3) == _best(rows, w1, w2, 3)
    if shape == "cloud" and size == 400:
        assert len(some) < 80


def test_fronts_stay_whole_when_tasks_hold_back_few_rows(spark, monkeypatch):
    monkeypatch.setattr(fronts, "HELD_ROWS", 5)
    users = spark.range(3000).select(
        F.pmod("id", F.lit(4)).cast("int").alias("bucket"), F.concat(F.lit("u"), "id").alias("user_id"),
        (F.pmod(F.xxhash64("id"), F.lit(1000)) / 7).alias("f1"),
        (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1000)) / 7).alias("f2"))
    rows, some = users.toPandas(), fronts.bucket_fronts(users, 2).toPandas()
    assert len(some) < len(rows) / 5 and fronts.bucket_fronts(users.limit(0), 2).count() == 0
    for w in [(1, 2), (-1, 5), (0, 0), (-3, -1)]:
        for bucket in range(4):
            assert _best(some[some.bucket == bucket], *w, 2) == _best(rows[rows.bucket == bucket], *w, 2)


def test_score_totals_equal_the_sums_over_all_pairs(spark):
    r = np.random.default_rng(1)
    odd = [(0.0, 0.0), (5.0, 0.0), (-5.0, 0.0), (0.0, -3.0), (-0.0, 3.0), (-4.0, -0.0)]
    users = np.array([*odd, *r.integers(-9, 9, (200, 2)).astype(float), *r.normal(0, 50, (200, 2))])
    ads = np.array([*odd, *r.integers(-9, 9, (60, 2)).astype(float)])
    people = spark.createDataFrame(users.tolist(), "f1 double, f2 double")
    offers = spark.createDataFrame([(f"ad{i}", *w) for i, w in enumerate(ads.tolist())],
                                   "ad_id string, w1 double, w2 double")
    got = scoring.score_totals(people, offers).toPandas().set_index("ad_id")
    scores = users @ ads.T
    got = got.loc[[f"ad{i}" for i in range(len(ads))]]
    assert (got["users"] == len(users)).all() and len(got) == len(ads)
    assert np.allclose(got["total"], scores.sum(0)) and np.allclose(got["total_abs"], np.abs(scores).sum(0))
    assert scoring.score_totals(people.limit(0), offers).count() == 0
