"""Passages that repeat across documents, found by hashing sentences and lines.

A text is cut at line ends and after sentences.  The words of each unit and of
each whole line are hashed, and hashes are counted over the whole corpus.  The
document with the smallest id keeps a repeated unit or line.  Elsewhere,
repeated lines are removed, and so are runs of repeated units from a minimum
number of words on, so that short phrases that many texts happen to use within
a line stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagreach.llm.tables import Stage
from tagreach.llm.words import Words, mix, small_batches, split_words

# Shorter units and lines are not looked up; they follow the units around them.
UNIT_WORDS = 3
# The least words of a run that is removed from within a line.  A passage set into a sentence loses its first
# unit, so this lies well below the 50 words of a passage that matters.
RUN_WORDS = 25
_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?\n\r", np.uint8))
_LINE_ENDS = np.isin(np.arange(256), np.frombuffer(b"\n\r", np.uint8))
# Sets the digest of a line apart from that of a sentence of the same words.
_LINE = np.int64(0x5DEECE66D)
CLEANED = ("doc_id long, text string, removed array<struct<start:long,length:long,words:long>>, "
           "removed_words long")


def _units(words: Words, at: np.ndarray = _ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and digest of every unit, text by text.

    ``at`` tells which bytes end a unit.
    """
    count = len(words.hashes)
    if not count:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = np.concatenate([[0], np.cumsum(at[words.data])])
    fresh = np.ones(count, bool)
    fresh[1:] = ends[words.start[1:]] > ends[words.end[:-1]]
    fresh[words.first[:-1][np.diff(words.first) > 0]] = True
    first = np.flatnonzero(fresh)
    size = np.diff(np.append(first, count))
    place = (np.arange(count) - np.repeat(first, size)).astype(np.uint64)
    return first, size, mix(np.add.reduceat(
        mix(words.hashes + place * np.uint64(0x9E3779B97F4A7C15)), first)).view(np.int64)


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and digest of every line, text by text."""
    first, size, digest = _units(words, _LINE_ENDS)
    return first, size, digest ^ _LINE


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct longer units and lines of each document."""
    for batch in small_batches(batches, "text"):
        words = split_words(batch.column("text"))
        first, size, digest = map(np.concatenate, zip(_units(words), _lines(words)))
        text = words.text[first[size >= UNIT_WORDS]]
        ids = batch.column("doc_id").to_numpy()[text]
        order = np.lexsort((digest[size >= UNIT_WORDS], ids))
        ids, found = ids[order], digest[size >= UNIT_WORDS][order]
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (found[1:] != found[:-1])
        yield pa.RecordBatch.from_pydict({"digest": found[new], "doc_id": ids[new]})


def _repeated(size: np.ndarray, digest: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which units or lines of one text are repeated.

    ``known`` holds the digests that an earlier document keeps.  What the text
    itself had before also counts as repeated.
    """
    again = np.ones(len(digest), bool)
    again[np.unique(digest, return_index=True)[1]] = False
    return (size >= UNIT_WORDS) & (np.isin(digest, known) | again)


def _runs(size: np.ndarray, repeated: np.ndarray, in_line: np.ndarray,
          least: int) -> list[tuple[int, int]]:
    """Runs of units to remove from one text, as first unit and unit after the last.

    ``in_line`` marks the units of repeated lines, which go whatever their length.
    """
    gone = in_line.copy()
    long = np.flatnonzero(size >= UNIT_WORDS)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated[long], [0]])))
    for a, b in zip(edges[::2], edges[1::2]):
        start, stop = long[a], long[b - 1] + 1
        if size[start:stop].sum() >= least:
            gone[start:stop] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
    return [(int(a), int(b)) for a, b in zip(edges[::2], edges[1::2])]


def _line_start(line_ends: np.ndarray, place: int, text: int) -> int:
    """Where the line around byte ``place`` begins, in the text that begins at ``text``."""
    before = np.searchsorted(line_ends, place, side="right")
    return max(text, int(line_ends[before - 1])) if before else text


def _remove(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = batch.column("text")
            words = split_words(texts)
            first, size, digest = _units(words)
            owner = np.searchsorted(first, words.first)
            line_first, line_size, line_digest = _lines(words)
            line_owner = np.searchsorted(line_first, words.first)
            line = np.searchsorted(line_first, first, side="right") - 1
            line_ends = np.flatnonzero(_LINE_ENDS[words.data]) + 1
            cleaned, removed, totals = [], [], []
            for i, text in enumerate(texts):
                text = text.as_py()
                known = batch.column("known")[i].values
                own = slice(owner[i], owner[i + 1])
                spans = []
                if known is not None and len(first[own]):
                    known, lines = known.to_numpy(), slice(line_owner[i], line_owner[i + 1])
                    in_line = _repeated(line_size[lines], line_digest[lines], known)
                    spans = _runs(size[own], _repeated(size[own], digest[own], known),
                                  in_line[line[own] - line_owner[i]], least)
                found, kept, at, chars = [], [], 0, 0
                if spans:
                    body = text.encode("utf-8")
                    for a, b in spans:
                        begin, after = owner[i] + a, owner[i] + b
                        start = int(words.start[first[begin]])
                        stop = int(words.start[first[after]]) if after < owner[i + 1] \
                            else int(words.at[i + 1])
                        if first[begin] == line_first[line[begin]] and (
                                after == owner[i + 1] or first[after] == line_first[line[after]]):
                            # Whole lines go with the marks before their first word.
                            start = _line_start(line_ends, start, int(words.at[i]))
                            if after < owner[i + 1]:
                                stop = _line_start(line_ends, stop, int(words.at[i]))
                        start, stop = start - int(words.at[i]), stop - int(words.at[i])
                        kept.append(body[at:start])
                        chars += len(kept[-1].decode("utf-8"))
                        length = len(body[start:stop].decode("utf-8"))
                        found.append({"start": chars, "length": length,
                                      "words": int(size[begin:after].sum())})
                        at, chars = stop, chars + length
                    text = b"".join([*kept, body[at:]]).decode("utf-8")
                cleaned.append(text)
                removed.append(found)
                totals.append(sum(f["words"] for f in found))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "text": pa.array(cleaned, pa.string()),
                "removed": pa.array(removed, pa.list_(pa.struct(
                    [("start", pa.int64()), ("length", pa.int64()), ("words", pa.int64())]))),
                "removed_words": pa.array(totals, pa.int64())})
    return run


def remove_repeats(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text", run_words: int = RUN_WORDS) -> DataFrame:
    """Remove lines and passages that an earlier document, or the same one, already has.

    Lines go from three words on, passages within a line from ``run_words`` on.
    Returns one row per input row: ``doc_id``, ``text`` without the removed
    passages, ``removed`` (where each passage began in the original text and
    its length, in characters, and its words) and ``removed_words``.  Null and
    empty texts come back as they are.  Rows that repeat an id are compared as
    one document; a row without an id comes back unchanged and counts for no
    other.  Other columns are ignored.
    """
    stage = Stage(spark, "unit-dedup")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text"))
    units = rows.where("doc_id IS NOT NULL").mapInArrow(_digests, "digest long, doc_id long")
    repeated = stage.keep(units.groupBy("digest").agg(
        F.min("doc_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n"))
    known = stage.keep(units.join(repeated, "digest").where("doc_id != keeper").groupBy(
        "doc_id").agg(F.collect_set("digest").alias("known")))
    return rows.join(known, "doc_id", "left").select("doc_id", "text", F.when(
        F.col("doc_id").isNotNull(), F.coalesce("known", F.array().cast("array<long>"))
    ).alias("known")).mapInArrow(_remove(run_words), CLEANED)
