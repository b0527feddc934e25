"""The user-by-tag matrix times the tag-by-ad matrix, a few users at a time.

Every task holds the ad weights, a small table, as arrays and multiplies the tags
of its users with them.  A user's scores are complete as soon as they are made, so
neither a shuffle nor the memory of a task grows with the number of scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Most ad weights sent to every task (about 60 bytes each).
MAX_AD_WEIGHTS = 500_000
# Scores, or products that add up to them, worked out at once.
CELLS = 1 << 20


@dataclass
class AdMatrix:
    """Ad weights by tag: those of ``tags[i]`` lie from ``first[i]`` to ``first[i + 1]``."""

    ads: pa.Array
    tags: pa.Array
    first: np.ndarray
    ad: np.ndarray
    weight: np.ndarray

    def norms(self) -> np.ndarray:
        return np.sqrt(np.bincount(self.ad, self.weight**2, len(self.ads)))


def ad_matrix(ad_weights: DataFrame, ad_ids: DataFrame | None = None) -> AdMatrix | None:
    """The ad weights as arrays, or None if there are too many to send to every task.

    ``ad_ids`` adds ads that may lack weights.  Ads are in ascending order.
    """
    found = ad_weights.where("tag IS NOT NULL AND weight IS NOT NULL").select(
        "ad_id", "tag", "weight").limit(MAX_AD_WEIGHTS + 1).toArrow()
    ids = found.column("ad_id")
    if ad_ids is not None:
        ids = ad_ids.select("ad_id").distinct().limit(MAX_AD_WEIGHTS + 1).toArrow().column("ad_id")
    if max(found.num_rows, len(ids)) > MAX_AD_WEIGHTS:
        return None
    ids, tags = pc.unique(ids), pc.unique(found.column("tag"))
    ids = ids.take(pc.sort_indices(ids))
    tag = pc.index_in(found.column("tag"), value_set=tags).to_numpy()
    order = np.argsort(tag, kind="stable")
    return AdMatrix(ids, tags, np.searchsorted(tag[order], np.arange(len(tags) + 1)),
                    pc.index_in(found.column("ad_id"), value_set=ids).to_numpy()[order],
                    found.column("weight").to_numpy()[order])


def user_tags(weights: DataFrame) -> DataFrame:
    """One row per user with the tags and weights as a list, ``_tags``, that the dictionary bounds."""
    return weights.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("tag", "weight"))).alias("_tags"))


def _multiply(lists: pa.Array, ads: AdMatrix) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores and whether a tag is shared, both by user and ad, and the length of each user's weights."""
    entries = lists.flatten()
    user = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
    weight = entries.field("weight").to_numpy(zero_copy_only=False)
    norms = np.sqrt(np.bincount(user, weight**2, len(lists)))
    tag = pc.index_in(entries.field("tag"), value_set=ads.tags).fill_null(-1).to_numpy()
    user, weight, tag = (values[tag >= 0] for values in (user, weight, tag))
    count = ads.first[tag + 1] - ads.first[tag]
    ends = np.cumsum(count)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(ads.first[tag] - ends + count, count)
    cell = np.repeat(user * len(ads.ads), count) + ads.ad[at]
    shape = len(lists), len(ads.ads)
    scores = np.bincount(cell, np.repeat(weight, count) * ads.weight[at], shape[0] * shape[1])
    shared = np.zeros(len(scores), bool)
    shared[cell] = True
    return scores.reshape(shape), shared.reshape(shape), norms


def leading(values: np.ndarray, among: np.ndarray, n: int) -> np.ndarray:
    """Mark the ``n`` largest values of every column, of those ``among``; earlier rows win ties."""
    if len(values) <= n:
        return among
    values = np.where(among, np.where(np.isnan(values), np.inf, values), -np.inf)
    last = np.partition(values, -n, axis=0)[-n]
    above = values > last
    level = among & (values == last)
    return above | (level & (np.cumsum(level, axis=0) <= n - above.sum(axis=0)))


def scored(users: DataFrame, ads: AdMatrix, zeros: bool = False, cosine: bool = False,
           per: str | None = None, n: int = 0) -> DataFrame:
    """Rows of ``users`` (see ``user_tags``) with every ad that shares a tag, and the ``score``.

    With ``zeros`` all other ads follow too.  With ``cosine`` the score is divided
    by the lengths of both sides' weights; sides of length 0 are left out.  With
    ``per`` set to ``user_id`` or ``ad_id``, rows that cannot be among the ``n`` best
    of their user or ad are left out: ties go to the smaller ad and the larger user,
    and cosines are compared to nine decimals.
    """
    kept = [f for f in users.schema.fields if f.name != "_tags"]
    names = [f.name for f in kept]
    shared_ads = users.sparkSession.sparkContext.broadcast(ads)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ads = shared_ads.value
        lengths = ads.norms()
        step = max(1, CELLS // max(len(ads.ads), len(ads.ad), 1))
        for batch in batches:
            if per == "ad_id":
                batch = batch.take(pc.array_sort_indices(batch.column("user_id"), order="descending"))
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                scores, chosen, norms = _multiply(part.column("_tags"), ads)
                if cosine:
                    product = norms[:, None] * lengths
                    chosen &= product != 0
                    scores = np.divide(scores, product, out=np.zeros_like(scores), where=chosen)
                ranked = np.round(scores, 9) if cosine else scores
                if zeros:
                    chosen[:] = True
                if per == "ad_id":
                    chosen = leading(ranked, chosen, n)
                elif per == "user_id":
                    chosen = leading(ranked.T, chosen.T, n).T
                user, ad = np.nonzero(chosen)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name).take(pa.array(user)) for name in names),
                     ads.ads.take(pa.array(ad)), pa.array(scores[user, ad])], [*names, "ad_id", "score"])

    return users.mapInArrow(run, T.StructType([*kept, T.StructField("ad_id", T.StringType()),
                                               T.StructField("score", T.DoubleType())]))
