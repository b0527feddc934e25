"""Keyed counters: prior totals plus one per distinct hit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_hits(hits: DataFrame) -> DataFrame:
    """Counted hits: retried copies (same hit_id) once, null counters ignored."""
    return hits.where(F.col("counter").isNotNull()).select("hit_id", "counter").distinct()


def hit_counts(hits: DataFrame) -> DataFrame:
    return distinct_hits(hits).groupBy("counter").agg(F.count(F.lit(1)).alias("count"))


def add_counts(totals: DataFrame, counts: DataFrame) -> DataFrame:
    """Per counter in either input, prior total (0 if absent) plus new count.

    A union and one aggregation rather than a full outer join; counter names
    are compared exactly.
    """
    both = totals.select("counter", "count").unionByName(counts.select("counter", "count"))
    return both.groupBy("counter").agg(F.sum("count").cast("long").alias("count"))


def increment_counters(totals: DataFrame, hits: DataFrame) -> DataFrame:
    return add_counts(totals, hit_counts(hits))


def normalized(df: DataFrame) -> DataFrame:
    """Counter names trimmed and lower-cased, other columns unchanged."""
    return df.withColumn("counter", F.lower(F.trim("counter")))


def site_day_rollup(counts: DataFrame) -> DataFrame:
    """Sum ``pv:<site>:<yyyymmdd>`` counters per (site, day); other names drop out."""
    parts = F.split("counter", ":")
    day = F.try_to_timestamp(F.get(parts, 2), F.lit("yyyyMMdd")).cast("date")
    named = counts.where(F.col("counter").rlike(r"^pv:[^:]+:[0-9]{8}$")).select(
        F.get(parts, 1).alias("site"), day.alias("day"), "count")
    return (named.where(F.col("day").isNotNull()).groupBy("site", "day")
            .agg(F.sum("count").cast("long").alias("views")))
