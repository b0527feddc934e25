"""Exact duplicate documents by deterministic block naming.

Each text is cut into blocks of a fixed number of characters, and every
distinct block gets an integer name.  Then each two adjacent names are named
again, level by level, until one name stands for the whole text.  Texts of the
same number of blocks are equal exactly when their last names are.

To name values, they are sorted within 2**48 small bins picked by a hash; bin
and position in it make up the name.  A name depends on nothing but the values
themselves, so a retried task finds the same one.  Almost every bin holds a
single value, at position 0.  The few values of the other bins are stored and
looked up by value, so different values never share a name.

Everything here runs as built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagreach.llm.tables import Stage

BLOCK_CHARS = 4096
PLACE_BITS = 16
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _bin(value: Column) -> Column:
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(value), PLACE_BITS), PLACE_BITS)


def _places(values: DataFrame, stage: Stage) -> DataFrame:
    """Values that share a bin with another one, with their positions in it."""
    bins = values.groupBy(_bin(F.col("value")).alias("bin")).agg(
        F.array_sort(F.collect_set("value")).alias("sorted"))
    return stage.keep(bins.where(F.size("sorted") > 1).select(
        "bin", F.posexplode("sorted").alias("place", "value")))


def _named(rows: DataFrame, values: Column, places: DataFrame, stage: Stage) -> DataFrame:
    """Turn the array ``values`` of each row into the array of their names."""
    named = rows.select("key", "blocks", F.transform(values, _bin).alias("names"))
    if places.isEmpty():
        return named
    moved = rows.select("key", F.posexplode(values).alias("at", "value")).withColumn(
        "bin", _bin(F.col("value"))).join(places.where("place > 0"), ["bin", "value"])
    moved = stage.keep(moved.groupBy("key").agg(
        F.map_from_entries(F.collect_set(F.struct("at", "place"))).alias("places")))
    return named.join(moved, "key", "left").select("key", "blocks", F.transform(
        "names", lambda name, at: name + F.coalesce(F.try_element_at("places", at), F.lit(0))
    ).alias("names"))


def block_names(texts: DataFrame, stage: Stage, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Name whole texts: ``doc_id``, ``text`` to ``doc_id``, ``text_sha256``, ``blocks``, ``name``."""
    rows = texts.select(
        F.struct("doc_id", F.sha2("text", 256).alias("text_sha256")).alias("key"), "text",
        F.greatest(F.lit(1), F.ceil(F.length("text") / block_chars)).cast("int").alias("blocks"))
    # One pass over the text; substring would count characters from its start for every block.
    blocks = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    places = _places(rows.select(F.explode(blocks).alias("value")), stage)
    level = stage.keep(_named(rows, blocks, places, stage))
    whole = level.where("blocks = 1")
    level = level.where("blocks > 1")
    pairs = F.transform(
        F.sequence(F.lit(0), F.ceil(F.size("names") / 2).cast("int") - 1),
        lambda i: F.struct(F.get("names", i * 2).alias("left"),
                           F.get("names", i * 2 + 1).alias("right")))
    while not level.isEmpty():
        places = _places(level.select(F.explode(pairs).alias("value")), stage)
        level = stage.keep(_named(level, pairs, places, stage))
        whole = whole.union(level.where("size(names) = 1"))
        level = level.where("size(names) > 1")
    return whole.select("key.*", "blocks", F.col("names")[0].alias("name"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Find the copies of every document.

    Texts are equal when identical after replacing each run of ASCII white
    space by one space; null counts as empty.  Returns one row per input row:
    ``doc_id``, ``keep_id`` (smallest id among the equal texts), ``group_size``
    (rows of equal text), ``kept`` (whether the row has that id) and
    ``text_sha256`` of the normalised text.  Other columns are ignored.  A row
    without an id counts in its group but is never the one that stays, unless
    no row of the group has an id; then all of them stay.
    """
    stage = Stage(spark, "exact-duplicates")
    names = block_names(docs.select(F.col(id_column).alias("doc_id"),
                                    normalised(F.col(text_column)).alias("text")),
                        stage, block_chars)
    groups = names.groupBy("blocks", "name").agg(F.min("doc_id").alias("keep_id"),
                                                 F.count("*").alias("group_size"))
    return names.join(groups, ["blocks", "name"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
