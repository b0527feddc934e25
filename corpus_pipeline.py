"""From raw documents to training sequences, one stored stage after another.

Each stage takes what the one before it kept and returns the same columns,
except the last, which returns token sequences.  Rows without a document id
pass through, and rows that repeat an id share its fate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagreach.llm import decontaminate, exact_dedup, near_dedup, packing, toxicity
from tagreach.llm.tables import Stage, without_ids
from tagreach.llm.tokens import vocabulary_path
from tagreach.sources import Tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones, finds toxic."""
    model = toxicity.fit(docs, Tables(spark, sf_dir).labels)
    score = next(name for name in ("toxicity", "toxicity_score", "toxicity_of_text")
                 if name not in docs.columns)
    scored = toxicity.with_scores(docs, model, score)
    return scored.where(scored[score] < toxicity.threshold_of(model, scored["lang"])).select(
        docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the one with the smallest id."""
    copies = Stage(spark, "drop-copies").keep(exact_dedup.exact_duplicates(spark, docs).where(
        "NOT kept").select("doc_id").distinct())
    return without_ids(docs, copies, "doc_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, keep the one with the smallest id."""
    copies = Stage(spark, "drop-near-copies").keep(near_dedup.near_duplicates(spark, docs).where(
        "NOT kept").select("doc_id").distinct())
    return without_ids(docs, copies, "doc_id")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    leaks = Stage(spark, "drop-leaks").keep(decontaminate.leaked_passages(
        spark, docs, Tables(spark, sf_dir).benchmark).select("doc_id").distinct())
    return without_ids(docs, leaks, "doc_id")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the token ids of each document into sequences of power-of-two length."""
    return packing.pieces(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    stage = Stage(spark, "corpus-pipeline")
    docs = Tables(spark, sf_dir).documents
    for _, step in STAGES:
        docs = stage.keep(step(spark, docs, sf_dir))
    return docs
