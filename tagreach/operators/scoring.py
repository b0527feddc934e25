"""Dot-product scoring of users against ads, and audience selection.

score(user, ad) = sum over shared tags of user weight x ad weight: the sparse
matrix product, with no zeros stored.  The ad side is a small table, so every task
multiplies whole users with it (see ``products``).  A larger one is joined on tag,
followed by a sum per (user, ad).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagreach.operators import products
from tagreach.operators.catalog import broadcast_if_small


def fixed_ad(dictionary: DataFrame, weights_by_idx: dict[int, float]) -> DataFrame:
    """An ad given as {dictionary idx: weight}, as rows (tag, ad_weight)."""
    lookup = F.create_map(*[x for i, w in sorted(weights_by_idx.items())
                            for x in (F.lit(int(i)).cast("long"), F.lit(float(w)))])
    return (dictionary.select("tag", F.try_element_at(lookup, F.col("idx")).alias("ad_weight"))
            .where(F.col("ad_weight").isNotNull()))


def audience_score(weights: DataFrame, ad: DataFrame) -> DataFrame:
    """Score of every user in ``weights`` against one ad; 0.0 without overlap."""
    joined = weights.join(ad, "tag", "left")
    return joined.groupBy("user_id").agg(
        F.sum(F.col("weight") * F.coalesce("ad_weight", F.lit(0.0))).alias("score"))


def top_n(scores: DataFrame, n: int, order: list, rank: str = "rank") -> DataFrame:
    """The n best rows overall, numbered from 1 (a TakeOrderedAndProject)."""
    best = scores.orderBy(*order).limit(n)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(scores: DataFrame, group: str, n: int, order: list,
                    rank: str = "rank") -> DataFrame:
    """The n best rows of every group, numbered from 1.

    Spark plans ``row_number() <= n`` with a partial WindowGroupLimit before
    the shuffle, so a group with very many rows only ships n rows per task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return scores.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


# Most ad weight rows broadcast to every task (about 60 bytes each).
MAX_BROADCAST_AD_WEIGHTS = products.MAX_AD_WEIGHTS


def _joined_affinity(weights: DataFrame, ad_weights: DataFrame) -> DataFrame:
    """The product for any number of ad weights, by a join on tag."""
    ads = ad_weights.select("tag", "ad_id", F.col("weight").alias("ad_weight"))
    return weights.select("user_id", "tag", "weight").join(ads, "tag").groupBy("user_id", "ad_id").agg(
        F.sum(F.col("weight") * F.col("ad_weight")).alias("score"))


def affinity(weights: DataFrame, ad_weights: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Sparse product: score of every (user_id, ad_id) sharing a tag.

    ``users`` restricts the result to its ``user_id`` and adds its other columns.
    They are joined before users meet ads, while there is one row per user.
    """
    ads = products.ad_matrix(ad_weights)
    if ads is None:
        scores = _joined_affinity(weights, ad_weights)
        return scores if users is None else users.join(scores, "user_id")
    rows = products.user_tags(weights)
    return products.scored(rows if users is None else users.join(rows, "user_id"), ads)


def best_ads(weights: DataFrame, ad_weights: DataFrame, n: int) -> DataFrame:
    """The ``n`` ads with the highest scores for every user; ties go to smaller ids."""
    ads = products.ad_matrix(ad_weights)
    scores = _joined_affinity(weights, ad_weights) if ads is None else products.scored(
        products.user_tags(weights), ads, per="user_id", n=n)
    return top_n_per_group(scores, "user_id", n, [F.desc("score"), F.asc("ad_id")])


def closest_users(weights: DataFrame, ad_weights: DataFrame, n: int) -> DataFrame:
    """The ``n`` users with the highest ``cosine``, to nine decimals, for every ad; ties go to larger ids."""
    ads = products.ad_matrix(ad_weights)
    if ads is None:
        length = F.sqrt(F.sum(F.col("weight") * F.col("weight")))
        cosines = _joined_affinity(weights, ad_weights).join(
            weights.groupBy("user_id").agg(length.alias("user_norm")), "user_id").join(
            ad_weights.groupBy("ad_id").agg(length.alias("ad_norm")), "ad_id").where(
            "user_norm > 0 AND ad_norm > 0").withColumn(
            "score", F.col("score") / (F.col("user_norm") * F.col("ad_norm")))
    else:
        cosines = products.scored(products.user_tags(weights), ads, cosine=True, per="ad_id", n=n)
    return top_n_per_group(cosines.select("ad_id", "user_id", F.round("score", 9).alias("cosine")),
                           "ad_id", n, [F.desc("cosine"), F.desc("user_id")])


def scores_of(pairs: DataFrame, weights: DataFrame, ad_weights: DataFrame) -> DataFrame:
    """Score of each given pair of ``ad_id`` and ``user_id``; 0.0 without a shared tag.

    Each is worked out from the tags of its user and its ad, which the dictionary
    bounds.  Pairs whose user or ad has no weights at all are left out.
    """
    users = weights.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "weight"))).alias("_has"))
    ads = ad_weights.groupBy("ad_id").agg(
        F.sort_array(F.collect_list(F.struct("tag", "weight"))).alias("_wants"))
    score = F.aggregate("_wants", F.lit(0.0), lambda total, want: total + want["weight"] * F.coalesce(
        F.try_element_at("_has", want["tag"]), F.lit(0.0)))
    return pairs.join(users, "user_id").join(
        broadcast_if_small(ads, MAX_BROADCAST_AD_WEIGHTS // 10), "ad_id").select(
        "ad_id", "user_id", score.alias("score"))


# Users of the largest weights per tag whose scores show what the best of an ad reach at least.
LEADERS = 10


def contenders(weights: DataFrame, ad_weights: DataFrame, n: int) -> DataFrame:
    """Pairs of ``ad_id`` and ``user_id`` that hold the ``n`` best users of every ad, and few others.

    The users with the largest weights of each tag are scored first; the n-th
    best of an ad among them is its mark.  The mark is then divided among the
    ad's tags, in proportion to the most that any user gets from each.  A user
    who stays below the part of every tag cannot reach the mark.  Weights may be
    negative.  An ad whose mark is not positive, or that has none, keeps all users
    who share a tag with it.
    """
    leaders = top_n_per_group(weights, "tag", LEADERS, [F.desc("weight"), F.desc("user_id")])
    scores = affinity(weights.join(leaders.select("user_id").distinct(), "user_id", "left_semi"),
                      ad_weights)
    marks = top_n_per_group(scores, "ad_id", n, [F.desc("score")]).where(
        (F.col("rank") == n) & (F.col("score") > 0)).select("ad_id", F.col("score").alias("mark"))
    reach = weights.groupBy("tag").agg(F.max("weight").alias("high"), F.min("weight").alias("low"))
    most = F.greatest(F.col("weight") * F.col("high"), F.col("weight") * F.col("low"), F.lit(0.0))
    parts = ad_weights.join(reach, "tag").join(marks, "ad_id", "left").withColumn("most", most)
    # The factor keeps users whose sum falls short by no more than rounding.
    part = F.col("mark") * F.lit(1 - 1e-9) * F.col("most") / F.sum("most").over(
        Window.partitionBy("ad_id"))
    parts = parts.select("tag", "ad_id", F.col("weight").alias("ad_weight"), part.alias("part"))
    return weights.join(broadcast_if_small(parts, MAX_BROADCAST_AD_WEIGHTS), "tag").where(
        F.col("part").isNull() | (F.col("weight") * F.col("ad_weight") >= F.col("part"))).select(
        "ad_id", "user_id").distinct()


def best_users(weights: DataFrame, ad_weights: DataFrame, n: int) -> DataFrame:
    """The ``n`` users with the highest scores for every ad; ties go to larger ids.

    Only contenders are scored.  Both tables are read several times, so store them first.
    """
    return top_n_per_group(scores_of(contenders(weights, ad_weights, n), weights, ad_weights), "ad_id",
                           n, [F.desc("score"), F.desc("user_id")])


def ad_reach(scores: DataFrame, ad_weights: DataFrame) -> DataFrame:
    """Per ad with weights: users reached (score > 0), score total and maximum."""
    per_ad = scores.groupBy("ad_id").agg(
        F.count(F.when(F.col("score") > 0, True)).alias("users"),
        F.sum("score").alias("total_score"), F.max("score").alias("max_score"))
    ads = ad_weights.select("ad_id").distinct()
    out = ads.join(per_ad, "ad_id", "left")
    return out.select("ad_id", F.coalesce("users", F.lit(0)).cast("long").alias("users"),
                      F.coalesce("total_score", F.lit(0.0)).alias("total_score"),
                      "max_score")


# Parts of the half circle within which running sums are taken.
DIRECTIONS = 4096


def score_totals(users: DataFrame, ads: DataFrame) -> DataFrame:
    """Per ad, the scores f1*w1 + f2*w2 of all users added up, signed and absolute.

    Users and ads are never paired.  A user turned by half a circle keeps the
    absolute score, so all can be turned into one half plane.  There the users on
    one side of the line across an ad's direction score positive and the others
    negative, and running sums of the points by direction give both sides.
    Returns ``ad_id``, ``users``, ``total`` and ``total_abs``; no rows without users.
    """
    f1, f2 = F.col("f1"), F.col("f2")
    turn = F.when((f2 < 0) | ((f2 == 0) & (f1 < 0)), -1.0).otherwise(1.0)
    sums = ["n", "f1", "f2", "g1", "g2"]
    points = users.select("f1", "f2", (f1 * turn).alias("g1"), (f2 * turn).alias("g2")).groupBy(
        F.atan2("g2", "g1").alias("angle")).agg(
        F.count("*").alias("n"), *(F.sum(c).alias(c) for c in sums[1:]))
    across = F.pmod(F.atan2("w2", "w1") + F.lit(math.pi / 2), F.lit(math.pi)).alias("angle")
    rows = points.unionByName(ads.select("ad_id", "w1", "w2", across), allowMissingColumns=True)
    rows = rows.withColumn("part", F.floor(F.col("angle") * (DIRECTIONS / math.pi)))
    upto = Window.partitionBy("part").orderBy("angle")
    zero = lambda c: F.coalesce(c, F.lit(0.0))
    within = rows.select("part", "ad_id", "w1", "w2", *(
        zero(F.sum(c).over(upto)).alias(f"{c}_within") for c in ("g1", "g2"))).where("ad_id IS NOT NULL")
    # One row for each part, so these windows hold few rows.
    parts = rows.groupBy("part").agg(*(F.sum(c).alias(c) for c in sums))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", *(zero(F.sum(c).over(earlier)).alias(f"{c}_before") for c in ("g1", "g2")),
                         *(F.sum(c).over(Window.partitionBy()).alias(c) for c in sums))
    side = lambda c: 2 * (F.col(f"{c}_before") + F.col(f"{c}_within")) - F.col(c)
    return within.join(parts, "part").where("n > 0").select(
        "ad_id", F.col("n").alias("users"), (f1 * F.col("w1") + f2 * F.col("w2")).alias("total"),
        F.abs(side("g1") * F.col("w1") + side("g2") * F.col("w2")).alias("total_abs"))


# Parts per doubling of a score within which scores are first counted.
PARTS = 64


def quantiles(scores: DataFrame, points: dict[str, float]) -> DataFrame:
    """Per ad, its number of ``users`` and the exact quantiles of their scores, named as in ``points``.

    Scores are first counted by size.  Only those of the sizes that hold a quantile
    are then looked at one by one.  ``scores`` is read twice.
    """
    size = F.when(F.col("score") == 0, F.lit(0)).otherwise(
        F.floor(PARTS * (1100 + F.least(F.log2(F.abs("score")), F.lit(1100.0))))).cast("long")
    sized = scores.select("ad_id", "score", F.when(F.col("score") < 0, -size).otherwise(size).alias("size"))
    ad = Window.partitionBy("ad_id")
    counts = sized.groupBy("ad_id", "size").agg(F.count("*").alias("n")).select(
        "ad_id", "size", F.sum("n").over(ad).alias("users"), "n",
        F.sum("n").over(ad.orderBy("size")).alias("upto"))
    place = F.ceil(F.col("point") * F.col("users"))
    places = counts.withColumn("_p", F.explode(F.array(*(
        F.struct(F.lit(name).alias("name"), F.lit(float(q)).alias("point")) for name, q in points.items()))))
    places = places.select("*", "_p.*").where((place <= F.col("upto")) & (place > F.col("upto") - F.col("n"))).select(
        "ad_id", "size", "users", "name", place.alias("place"), (F.col("upto") - F.col("n")).alias("before"))
    near = sized.join(F.broadcast(places.select("ad_id", "size").distinct()), ["ad_id", "size"]).groupBy(
        "ad_id", "size", "score").agg(F.count("*").alias("n"))
    near = near.withColumn("upto", F.sum("n").over(Window.partitionBy("ad_id", "size").orderBy("score")))
    return places.join(near, ["ad_id", "size"]).where(F.col("before") + F.col("upto") >= F.col("place")).groupBy(
        "ad_id", "users").agg(*(F.min(F.when(F.col("name") == name, F.col("score"))).alias(name)
                                for name in points))


# Ads handled together when zeros are added.
ADS_PER_BLOCK = 1000


def dense_scores(members: DataFrame, weights: DataFrame, ad_weights: DataFrame,
                 ad_ids: DataFrame) -> DataFrame:
    """Every ad against every member, zeros included, in long form.

    Members are multiplied with all ads at once if these are few.  Otherwise ads are
    dealt into blocks by hash.  A member's sparse scores are gathered per block, and
    zeros fill in the block's other ads after the last shuffle, so the work per member
    grows in step with the ads and no list grows with them.
    """
    matrix = products.ad_matrix(ad_weights, ad_ids)
    if matrix is not None:
        users = members.select("user_id").join(products.user_tags(weights), "user_id", "left")
        return products.scored(users, matrix, zeros=True).select("ad_id", "user_id", "score")
    ads = ad_ids.select("ad_id").distinct()
    count = 1 + ads.count() // ADS_PER_BLOCK
    block = F.pmod(F.xxhash64("ad_id"), F.lit(count)).alias("block")
    blocks = ads.groupBy(block).agg(F.collect_list("ad_id").alias("_ads"))
    sparse = _joined_affinity(weights.join(members.select("user_id"), "user_id", "left_semi"),
                              ad_weights)
    scored = sparse.groupBy("user_id", block).agg(
        F.collect_list(F.struct("ad_id", "score")).alias("_s"))
    nothing = F.array().cast("array<struct<ad_id:string,score:double>>")
    every = members.select("user_id").crossJoin(blocks).join(
        scored, ["user_id", "block"], "left").withColumn("_s", F.coalesce("_s", nothing))
    zeros = F.transform(F.array_except("_ads", F.col("_s.ad_id")), lambda ad: F.struct(
        ad.alias("ad_id"), F.lit(0.0).alias("score")))
    return every.select("user_id", F.explode(F.concat("_s", zeros)).alias("_p")).select(
        "_p.ad_id", "user_id", "_p.score")
