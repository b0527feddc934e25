"""Declared schemas of the input tables and their readers.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``.  Reading
with the declared schema (instead of inferring it) keeps plans stable and lets
Parquet push filters and column pruning down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    # Ordered tag list: idx is the 0-based vector position.
    "tag_dictionary": T.StructType([
        T.StructField("tag", T.StringType()),
        T.StructField("idx", T.LongType()),
        T.StructField("category", T.StringType()),
    ]),
    # Ad targeting log: one weight per (ad, tag) assignment, seq = write order.
    "ad_tags": T.StructType([
        T.StructField("ad_id", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("seq", T.LongType()),
    ]),
    # Ads with the feature weights used by live scoring.
    "ad_catalog": T.StructType([
        T.StructField("ad_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    # Prior page-view counter totals.
    "pv_totals": T.StructType([
        T.StructField("counter", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("as_of", T.TimestampType()),
    ]),
    # Declared users.
    "members": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("signup_at", T.TimestampType()),
    ]),
    # Dump of the wide-column user store, every version of every cell.
    "user_cells": T.StructType([
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("version", T.LongType()),
    ]),
    # Change log against the cell store; change_id gives apply order.
    "cell_changes": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("changed_at", T.TimestampType()),
    ]),
    # Topic records of live profiles, in the message-broker record layout.
    "profile_messages": T.StructType([
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]),
    # Raw text lines as a line stream receives them.
    "text_lines": T.StructType([
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]),
    # Page-view hits to add to counters.
    "pv_hits": T.StructType([
        T.StructField("hit_id", T.LongType()),
        T.StructField("counter", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]),
    # Ads shown to users; user_id is null when nobody was signed in.
    "ad_impressions": T.StructType([
        T.StructField("impression_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ad_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]),
    # Clicks on the ads shown.
    "ad_clicks": T.StructType([
        T.StructField("click_id", T.LongType()),
        T.StructField("impression_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one input folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
