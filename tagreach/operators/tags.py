"""User and ad tag weights: extraction, cleaning, encoding and dense vectors.

W, the user tag weights, come from the ``cf:total`` cells of the user store,
keyed ``user+tag``.  AW, the ad weights, come from the ad targeting log, where
a later assignment of a pair replaces the earlier one.  Both are joined to the
tag dictionary, a small table that is broadcast by Spark's size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagreach.functions import decode_utf8, finite_number, is_finite, key_part


def _dict_tags(dictionary: DataFrame) -> DataFrame:
    return dictionary.select("tag", "idx")


def tag_cells(cells: DataFrame, family: str = "cf", qualifier: str = "total") -> DataFrame:
    """Tag cells of the store, with the key split into user and tag.

    Further parts of the key are ignored; keys without a non-empty tag part
    are dropped.
    """
    picked = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    split = picked.select(key_part("row_key", 0).alias("user_id"),
                          key_part("row_key", 1).alias("tag"), "value", "version")
    return split.where(F.col("tag").isNotNull() & (F.col("tag") != ""))


def user_tag_weights(cells: DataFrame, dictionary: DataFrame) -> DataFrame:
    """W: one row per (user_id, tag) with weight, version and the tag's idx.

    Unknown tags are dropped before the shuffle (a broadcast semi-join with
    the dictionary); per pair the newest version wins, ties going to the
    bytewise larger value; the winner must parse as a finite number.
    """
    tc = tag_cells(cells).join(_dict_tags(dictionary), "tag")
    # Hash-partition by user only: a user's rows are bounded by the dictionary
    # size, and every later per-user or per-(user, ad) aggregation and ranking
    # reuses this partitioning instead of shuffling again.
    tc = tc.repartition("user_id")
    latest = tc.groupBy("user_id", "tag", "idx").agg(
        F.max(F.struct("version", "value")).alias("_w"))
    weights = latest.select("user_id", "tag", "idx",
                            finite_number(decode_utf8("_w.value")).alias("weight"),
                            F.col("_w.version").alias("version"))
    return weights.where(F.col("weight").isNotNull())


def user_tag_quarantine(cells: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Tag cells that cannot become weights, one row per row key with a reason.

    bad_key, unknown_tag and bad_number are checked in this order on each row
    key's newest total; missing_total marks row keys with tag-family cells
    but no total.  One aggregation over the family.
    """
    fam = cells.where(F.col("family") == "cf")
    per_key = fam.groupBy("row_key").agg(F.max(F.when(
        F.col("qualifier") == "total", F.struct("version", "value"))).alias("_w"))
    tag = key_part("row_key", 1)
    known = F.broadcast(_dict_tags(dictionary).select(
        F.col("tag").alias("_tag"), F.lit(True).alias("_known")))
    keyed = per_key.withColumn("_tag", tag).join(known, "_tag", "left")
    reason = (F.when(F.col("_w").isNull(), F.lit("missing_total"))
              .when(F.col("_tag").isNull() | (F.col("_tag") == ""), F.lit("bad_key"))
              .when(F.col("_known").isNull(), F.lit("unknown_tag"))
              .when(finite_number(decode_utf8("_w.value")).isNull(), F.lit("bad_number")))
    return keyed.select("row_key", reason.alias("reason")).where(F.col("reason").isNotNull())


def latest_weights(ad_tags: DataFrame) -> DataFrame:
    """Last assignment (highest seq) of every (ad_id, tag); null weights ignored."""
    kept = ad_tags.where(F.col("weight").isNotNull())
    last = kept.groupBy("ad_id", "tag").agg(F.max(F.struct("seq", "weight")).alias("_w"))
    return last.select("ad_id", "tag", F.col("_w.weight").alias("weight"),
                       F.col("_w.seq").alias("seq"))


def ad_tag_weights(ad_tags: DataFrame, dictionary: DataFrame) -> DataFrame:
    """AW: latest weight of each (ad_id, tag) for tags in the dictionary."""
    return latest_weights(ad_tags).join(_dict_tags(dictionary), "tag").select(
        "ad_id", "tag", "idx", "weight")


def ad_tags_quarantine(ad_tags: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Targeting rows that cannot become weights: null_weight, then unknown_tag."""
    rows = ad_tags.dropDuplicates(["seq"])
    known = _dict_tags(dictionary).select(F.col("tag"), F.lit(True).alias("_known"))
    checked = rows.join(known, "tag", "left")
    reason = (F.when(~is_finite("weight"), F.lit("null_weight"))
              .when(F.col("_known").isNull(), F.lit("unknown_tag")))
    return (checked.select("seq", "ad_id", "tag", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def dictionary_encode(df: DataFrame, column: str, dictionary: DataFrame,
                      key: str = "tag", out: str = "idx") -> DataFrame:
    """Add the 0-based dictionary position of ``column``; null when unknown."""
    d = dictionary.select(F.col(key).alias(column), F.col("idx").alias(out))
    return df.join(d, column, "left")


def user_tag_lists(weights: DataFrame) -> DataFrame:
    """Each user's (tag, weight) pairs as one list sorted by tag."""
    return weights.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("tag", "weight"))).alias("tags"))


def dimension(dictionary: DataFrame) -> int:
    """Number of dictionary entries (the dictionary is a small, bounded table)."""
    return dictionary.count()


def dense_vector(entries, size: int) -> F.Column:
    """Dense array of ``size`` doubles from a map idx -> weight; absent is 0.0."""
    if size <= 0:
        return F.array().cast("array<double>")
    return F.transform(F.sequence(F.lit(0).cast("long"), F.lit(size - 1).cast("long")),
                       lambda i: F.coalesce(F.try_element_at(entries, i), F.lit(0.0)))


def vectors(weights: DataFrame, dictionary: DataFrame, key: str = "user_id") -> DataFrame:
    """Dense vector in dictionary order for every key present in ``weights``.

    Grouping is per key, so a group never exceeds the dictionary size.
    """
    maps = weights.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("idx", "weight"))).alias("_m"))
    return maps.select(key, dense_vector(F.col("_m"), dimension(dictionary)).alias("vector"))


def vectors_over(keys: DataFrame, weights: DataFrame, dictionary: DataFrame,
                 key: str = "user_id") -> DataFrame:
    """Dense vectors for every declared key; keys without weights get zeros."""
    maps = weights.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("idx", "weight"))).alias("_m"))
    joined = keys.select(key).join(maps, key, "left")
    empty = F.create_map().cast("map<bigint,double>")
    return joined.select(key, dense_vector(F.coalesce("_m", empty),
                                           dimension(dictionary)).alias("vector"))


def tag_popularity(weights: DataFrame, ad_weights: DataFrame,
                   dictionary: DataFrame) -> DataFrame:
    """Per dictionary tag: users holding it, their weight sum, ads targeting it."""
    users = weights.groupBy("tag").agg(F.count(F.lit(1)).alias("users"),
                                       F.sum("weight").alias("weight_sum"))
    ads = ad_weights.groupBy("tag").agg(F.count(F.lit(1)).alias("ads"))
    out = _dict_tags(dictionary).join(users, "tag", "left").join(ads, "tag", "left")
    return out.select("tag", "idx", F.coalesce("users", F.lit(0)).alias("users"),
                      F.coalesce("weight_sum", F.lit(0.0)).alias("weight_sum"),
                      F.coalesce("ads", F.lit(0)).alias("ads"))


def cold_members(members: DataFrame, weights: DataFrame) -> DataFrame:
    """Members without any usable tag weight."""
    tagged = weights.select("user_id").distinct()
    return members.join(tagged, "user_id", "left_anti").select("user_id", "signup_at")


def orphan_tag_users(members: DataFrame, weights: DataFrame) -> DataFrame:
    """Users holding tag weights who are not members, with their tag count."""
    per_user = weights.groupBy("user_id").agg(F.count(F.lit(1)).alias("tags"))
    return per_user.join(members.select("user_id"), "user_id", "left_anti")
