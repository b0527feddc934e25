"""Phrases whose words stand together more often than apart.

A phrase can only be frequent if both phrases left after dropping its first or
its last word are.  So phrases grow word by word: hashes of the next length are
counted only where both shorter ones may be frequent, which a bitmap of fixed
size tells.  Hash counts are never too low, so no frequent phrase is lost.  What
they leave is counted exactly: double-array tries of the candidates, in blocks of
bounded size, are broadcast and walked from all places of a text at once, and
the counts of all tasks are summed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagreach.llm.phrase_trie import build
from tagreach.llm.tables import Stage
from tagreach.llm.totals import bitmap_of, summed
from tagreach.llm.words import _STEP, mix, small_batches, spans, split_words

LONGEST = 4
BATCH = 4 << 20  # text worked on at once; a task takes about thirty times as much memory
BLOCK = 500_000  # candidates in one trie
BITS = 26  # the bitmap of frequent hashes has 2**BITS bits

_BYTES = np.arange(256)
_CUT = np.isin(_BYTES, np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
_IN_WORD = ~_CUT & ~np.isin(_BYTES, [9, 32])
_PHRASE = ("hash long, lang string, phrase string, words array<long>, firsts array<long>, "
           "rests array<long>, inner array<long>")


def longer(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word at their end."""
    return mix(phrases * _STEP + words)


class Places:
    """The words of a batch and the hashes of the phrases that begin at each."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = split_words(batch.column("text"), _IN_WORD)
        self.text = self.words.text
        self.langs = batch.column("lang").to_pylist()
        seeds = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(),
                                      "little") for lang in set(self.langs)}
        seed = np.array([seeds[lang] for lang in self.langs], np.uint64)
        cuts = np.cumsum(_CUT[self.words.data], dtype=np.int64)
        piece = cuts[self.words.start] if len(self.text) else self.text
        ends = np.flatnonzero((np.diff(piece, append=-1) != 0) | (np.diff(self.text, append=-1) != 0))
        place = np.arange(len(piece))
        self.rest = np.repeat(ends, np.diff(ends, prepend=-1)) - place + 1
        self.hashes = [mix(self.words.hashes ^ seed[self.text])]

    def grow(self) -> None:
        """Add hashes of the phrases that are one word longer; 0 where the piece is over."""
        size, last = len(self.hashes), self.hashes[-1]
        following = np.concatenate([self.hashes[0][size:], np.zeros(size, np.uint64)])[:len(last)]
        self.hashes.append(np.where(self.rest > size, longer(last, following), np.uint64(0)))


def _in(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64((1 << BITS) - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _candidates(places: Places, bitmaps: list[np.ndarray]) -> np.ndarray:
    """Places where a phrase one word longer than the bitmaps know may be frequent."""
    on = np.arange(len(places.text))
    for size, bitmap in enumerate(bitmaps, 1):
        last = places.hashes[size - 1]
        on = on[places.rest[on] > size]
        on = on[_in(bitmap, last[on])]
        on = on[_in(bitmap, last[on + 1])]
        places.grow()
    return on


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each language and how often they occur, batch by batch."""
    for batch in small_batches(batches, "text", BATCH):
        places = Places(batch)
        words = places.words
        found, first, count = np.unique(places.hashes[0], return_index=True, return_counts=True)
        sizes = words.end[first] - words.start[first]
        spelled = pa.Array.from_buffers(pa.large_string(), len(found), [
            None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)),
            pa.py_buffer(words.data[spans(words.start[first], sizes)])])
        langs = pa.array(places.langs, pa.string()).take(pa.array(places.text[first]))
        yield pa.RecordBatch.from_arrays([
            pa.array(found.view(np.int64)), langs, spelled.cast(pa.string()), pa.array(count)],
            ["hash", "lang", "phrase", "n"])


def _longer_counts(bitmaps: list[np.ndarray]):
    """Count phrases one word longer than the bitmaps know, batch by batch.

    Each is named by the hashes of all its words but the last, and of the last.
    """
    size = len(bitmaps)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH):
            places = Places(batch)
            on = _candidates(places, bitmaps)
            _, first, count = np.unique(places.hashes[size][on], return_index=True,
                                        return_counts=True)
            at = on[first]
            yield pa.RecordBatch.from_arrays([
                pa.array(places.hashes[size - 1][at].view(np.int64)),
                pa.array(places.hashes[0][at + size].view(np.int64)), pa.array(count)],
                ["first", "last", "n"])
    return run


def _hashes_inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the hashes of both sides of every cut of a phrase, and of the phrases inside it."""
    for batch in batches:
        lists = batch.column("words")
        size = len(lists[0]) if batch.num_rows else 2
        words = lists.flatten().to_numpy().view(np.uint64).reshape(-1, size)
        of = {1: words}
        for k in range(2, size):
            of[k] = longer(of[k - 1][:, :size - k + 1], words[:, k - 1:])
        sides = [[of[k][:, 0] for k in range(1, size)], [of[size - k][:, k] for k in range(1, size)],
                 [of[k][:, j] for k in range(2, size) for j in range(size - k + 1)]]
        columns = [pa.array(list(np.stack(side, 1).view(np.int64)) if side else
                            [[]] * len(words), _HASHES) for side in sides]
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns],
                                         [*batch.schema.names, "firsts", "rests", "inner"])


_HASHES = pa.list_(pa.int64())


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the hash of a phrase in place of those of its start and its last word."""
    for batch in batches:
        first, last = (batch.column(c).to_numpy().view(np.uint64) for c in ("first", "last"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(longer(first, last).view(np.int64)),
             *(batch.column(c) for c in ("lang", "phrase", "words"))],
            ["hash", "lang", "phrase", "words"])


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both steps in one, so that a task needs a single Python worker."""
    return _hashes_inside(_named(batches))


def _counted(spark: SparkSession, texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Exact counts of some phrases and of all their words, by hash."""
    table = phrases.select("hash", "words").toArrow()
    lists = pa.chunked_array(table.column("words").chunks, _HASHES).combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    single = np.unique(values)
    words = np.zeros((len(sizes) + len(single), LONGEST), np.int64)
    words[:len(sizes)][np.arange(LONGEST) < sizes[:, None]] = values
    words[len(sizes):, 0] = single
    trie = build(words, np.concatenate([sizes, np.ones(len(single), sizes.dtype)]))

    def count(batch: pa.RecordBatch) -> np.ndarray:
        places = Places(batch)
        return trie.count(places.hashes[0].view(np.int64), places.rest, len(words))

    totals = summed(texts, "text", len(words), count)
    hashes = np.concatenate([table.column("hash").to_numpy(), single])
    return spark.createDataFrame(pa.table({"hash": hashes, "f": totals}))


def collocations(spark: SparkSession, docs: DataFrame, least: int = 30, covered: int = 80,
                 top: int = 2000, text_column: str = "text",
                 lang_column: str = "lang") -> DataFrame:
    """The phrases of 2 to 4 words of each language that hold together best.

    Texts are split into pieces at ``.,;:!?`` and line ends, and pieces into
    words at spaces and tabs; the letters A-Z count as lower case.  A phrase
    must occur ``least`` times.  Cut in two, it scores 2,000,000 times its count
    ``a`` over the summed counts ``l`` and ``r`` of both sides, rounded down; its
    lowest cut counts, the first of equals.  A phrase gives way to a longer one
    around it that has at least ``covered`` percent of its count.

    Returns the first ``top`` phrases of each language by score, count and
    spelling: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``.  Null texts count as empty, a null language as
    ``und``.  Repeated rows count one by one.  Other columns are ignored.
    """
    stage = Stage(spark, "collocations")
    texts = docs.select(F.coalesce(text_column, F.lit("")).alias("text"),
                        F.coalesce(lang_column, F.lit("und")).alias("lang"))
    words = stage.keep(texts.mapInArrow(
        _word_counts, "hash long, lang string, phrase string, n long").groupBy(
        "hash", "lang", "phrase").agg(F.sum("n").alias("n")))
    single = words.where(F.col("n") >= least).select(
        "hash", "lang", "phrase", F.array("hash").alias("words"))
    bitmaps, found = [bitmap_of(single, BITS)], [single]
    for size in range(2, LONGEST + 1):
        frequent = texts.mapInArrow(_longer_counts(bitmaps), "first long, last long, n long").groupBy(
            "first", "last").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        shorter = found[-1].select(F.col("hash").alias("first"), "lang",
                                   F.col("phrase").alias("start"), F.col("words").alias("known"))
        last = single.select(F.col("hash").alias("last"), F.col("phrase").alias("end"))
        found.append(stage.keep(frequent.join(shorter, "first").join(last, "last").select(
            "first", "last", "lang", F.concat_ws(" ", "start", "end").alias("phrase"),
            F.concat("known", F.array("last")).alias("words")).mapInArrow(_spelled, _PHRASE)))
        if size < LONGEST:
            bitmaps.append(bitmap_of(found[-1], BITS))
    phrases = reduce(DataFrame.union, found[1:])
    blocks = -(-phrases.count() // BLOCK) or 1
    exact = reduce(DataFrame.union, [
        stage.keep(_counted(spark, texts, phrases.where(F.pmod("hash", F.lit(blocks)) == block)))
        for block in range(blocks)]).dropDuplicates(["hash"])
    found = stage.keep(phrases.join(exact, "hash").where(
        F.col("f") >= least).withColumnRenamed("f", "a"))
    side = {name: exact.select(F.col("hash").alias(name), F.col("f").alias(count))
            for name, count in (("first", "l"), ("rest", "r"))}
    cuts = found.select("hash", "a", F.posexplode(F.arrays_zip("firsts", "rests"))).select(
        "hash", "a", "pos", F.col("col.firsts").alias("first"), F.col("col.rests").alias("rest"))
    lowest = cuts.join(side["first"], "first").join(side["rest"], "rest").withColumn(
        "score", F.expr("(2000000 * cast(a AS decimal(20, 0))) div (l + r)")).groupBy("hash").agg(
        F.min(F.struct("score", "pos", "l", "r")).alias("cut"))
    around = found.select(F.explode("inner").alias("hash"), F.col("a").alias("longer")).groupBy(
        "hash").agg(F.max("longer").alias("longer"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    own = found.join(lowest, "hash").join(around, "hash", "left").where(
        F.expr(f"longer IS NULL OR 100 * longer < {covered} * a"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return own.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn(
        "rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top).join(
        F.broadcast(totals), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
