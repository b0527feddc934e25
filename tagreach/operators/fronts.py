"""The few users that can be among the best for any ad with two feature weights.

A score f1*w1 + f2*w2 is linear in the user's point (f1, f2).  The k-th best user
of any ad therefore lies on one of the k outermost convex layers of all points:
a point within k layers has a better one on each of them, whatever the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Score differences below this share of the largest coordinate may be rounding.
ROUNDING = 1e-14
# Rows that a task holds back for comparison with the rows to come.
HELD_ROWS = 200_000


def _corners(points: np.ndarray) -> np.ndarray:
    """Corners of the convex hull in order, from points sorted by x, then y."""
    def half(rows: list) -> list:
        chain: list = []
        for x, y in rows:
            while len(chain) > 1:
                (ax, ay), (bx, by) = chain[-2:]
                if (bx - ax) * (y - ay) > (by - ay) * (x - ax):
                    break
                chain.pop()
            chain.append((x, y))
        return chain

    rows = points.tolist()
    return np.array(half(rows)[:-1] + half(rows[::-1])[:-1] or rows)


def _on_edge(points: np.ndarray) -> np.ndarray:
    """Which points lie on the hull of all, edges included, up to rounding."""
    corners = _corners(points)
    nearest = np.full(len(points), np.inf)
    for a, b in zip(corners, np.roll(corners, -1, axis=0)):
        (dx, dy), (px, py) = b - a, (points - a).T
        length = np.hypot(dx, dy)
        np.minimum(nearest, (dx * py - dy * px) / length if length else 0.0, out=nearest)
    return nearest <= ROUNDING


def front(rows: pd.DataFrame, n: int) -> pd.DataFrame:
    """The rows that can be among the ``n`` best of some ad; equal scores go to larger ids.

    ``rows`` holds ``user_id``, ``f1`` and ``f2``.  Of users at the same point only
    the ``n`` largest ids count, and an ad without weights takes the largest of all.
    """
    rows = rows.sort_values("user_id", ascending=False, kind="stable")
    rows = rows[(rows.groupby(["f1", "f2"]).cumcount() < n) | (np.arange(len(rows)) < n)]
    scale = max(float(rows[["f1", "f2"]].abs().to_numpy().max(initial=0.0)), 1e-300)
    points, place = np.unique(rows[["f1", "f2"]].to_numpy() / scale, axis=0, return_inverse=True)
    kept, left = np.zeros(len(points), bool), np.arange(len(points))
    for _ in range(n):
        if len(left):
            edge = _on_edge(points[left])
            kept[left[edge]] = True
            left = left[~edge]
    return rows[kept[place.ravel()] | (np.arange(len(rows)) < n)]


def bucket_fronts(profiles: DataFrame, n: int) -> DataFrame:
    """Reduce every ``bucket`` of users to those that can be among the ``n`` best of some ad.

    ``profiles`` holds ``bucket``, ``user_id``, ``f1`` and ``f2``; other columns are
    dropped.  Tasks compare rows as they come and hold back few of them.  Some
    users too many may stay, for instance where a bucket lies in several tasks,
    but none is missing.  The best of all users are the best of these rows.
    """
    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, pd.DataFrame] = {}
        for batch in batches:
            for bucket, rows in batch.groupby("bucket"):
                held[bucket] = front(pd.concat([held[bucket], rows]) if bucket in held else rows, n)
            if sum(map(len, held.values())) > HELD_ROWS:
                yield from held.values()
                held = {}
        yield from held.values()

    return profiles.select("bucket", "user_id", "f1", "f2").mapInPandas(
        reduce, "bucket int, user_id string, f1 double, f2 double")
