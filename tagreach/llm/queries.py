"""The corpus operators applied to whole stored tables.

Every function reads ``<folder>/<table>.parquet`` and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagreach.llm import (byte_dedup, collocations, cross_tokens, decontaminate, exact_dedup, id_files, near_dedup, packing,
                          toxicity, unit_dedup)
from tagreach.llm.numbering import running_totals
from tagreach.llm.site_template import extract_main_text
from tagreach.llm.tables import Stage
from tagreach.llm.tokens import vocabulary_path
from tagreach.session import work_dir
from tagreach.sources import Tables


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return near_dedup.near_duplicates(spark, Tables(spark, folder).documents)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of every text stays."""
    return exact_dedup.exact_duplicates(spark, Tables(spark, folder).documents)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    return extract_main_text(spark, Tables(spark, folder).pages).withColumn(
        "n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences.

    Each sequence is one piece, so a piece always begins at offset 0.
    """
    found = packing.pieces(Tables(spark, folder).documents, vocabulary_path())
    return packing.numbered(spark, found.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    tables = Tables(spark, folder)
    return decontaminate.leaked_passages(spark, tables.documents, tables.benchmark)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents never gives labels.

    ``flagged`` applies the threshold of the document's language.
    """
    tables = Tables(spark, folder)
    docs = tables.documents.select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    model = toxicity.fit(docs, tables.labels, fold != 0)
    return toxicity.with_scores(docs, model, "score").select(
        "doc_id", (fold == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        (F.col("score") >= toxicity.threshold_of(model, F.col("lang"))).alias("flagged"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files and describe what the files hold."""
    target = work_dir(spark, "token-ids")
    id_files.write_ids(spark, Tables(spark, folder).documents, vocabulary_path(), target)
    found = id_files.read_ids(spark, target).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    return running_totals(found, ["doc_id", "n_tokens", "ids_crc32"], "n_tokens", "start",
                          Stage(spark, "token-positions")).select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return unit_dedup.remove_repeats(spark, Tables(spark, folder).documents)


def aligned_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a sentence-piece vocabulary cut every document."""
    return cross_tokens.token_alignment(
        spark, Tables(spark, folder).documents, vocabulary_path(),
        vocabulary_path(name="piece_bpe_32k.model"))


def phrases_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of each language of the corpus."""
    return collocations.collocations(spark, Tables(spark, folder).documents)


def texts_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that stand earlier."""
    return byte_dedup.remove_repeated_bytes(spark, Tables(spark, folder).documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
