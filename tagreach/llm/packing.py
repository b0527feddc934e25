"""Training sequences by power-of-two decomposition of documents.

The ids of a document, with an end id after them, are cut into pieces whose
lengths are powers of two: as many of the longest length as fit, then the
binary digits of what is left, longest first.  Every piece is a sequence of its
own.  Sequences of equal length are numbered one after another, so that batches
can be drawn from one length at a time; no sequence holds two documents and
none needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagreach.llm.numbering import running_totals
from tagreach.llm.tables import Stage
from tagreach.llm.tokens import encoder
from tagreach.llm.words import small_batches

LONGEST = 1024
END_ID = 0
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Powers of two, none above ``longest``, that add up to ``tokens``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [
        1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def _cut(vocabulary: str, longest: int):
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 20):
            out: dict[str, list] = {k: [] for k in
                                    ("doc_id", "start", "length", "doc_tokens", "ids")}
            encode = encoder(vocabulary).encode
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py()) + end
                start = 0
                for length in piece_lengths(len(ids) // 4, longest):
                    out["doc_id"].append(doc)
                    out["start"].append(start)
                    out["length"].append(length)
                    out["doc_tokens"].append(len(ids) // 4)
                    out["ids"].append(ids[4 * start:4 * (start + length)])
                    start += length
            yield pa.RecordBatch.from_pydict(out, pa.schema(
                [(k, pa.binary() if k == "ids" else pa.int64()) for k in out]))
    return run


def pieces(docs: DataFrame, vocabulary: str, id_column: str = "doc_id",
           text_column: str = "text", longest: int = LONGEST) -> DataFrame:
    """Cut every document into sequences of power-of-two length.

    Returns one row per sequence: ``doc_id``, ``start`` (the document's ids
    before it), ``length``, ``doc_tokens`` (ids of the document with the end
    id) and ``ids`` (little-endian unsigned 32-bit numbers).  A null or empty
    text gives one sequence of the end id.  Rows that repeat an id, or have
    none, are cut each on their own.  Other columns are ignored.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("the longest sequence must be a power of two")
    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text")).mapInArrow(
        _cut(vocabulary, longest), PIECES)


def numbered(spark: SparkSession, sequences: DataFrame) -> DataFrame:
    """Add ``sequence_id``, counted from 0 by length, document and start.

    Only ``doc_id``, ``start`` and ``length`` decide the number; leave large
    columns out of ``sequences`` and join them later by these.
    """
    stage = Stage(spark, "packing")
    alike = sequences.withColumn("one", F.lit(1).cast("long"))
    return running_totals(alike, ["length", *[c for c in sequences.columns if c != "length"]],
                          "one", "sequence_id", stage).drop("one")
