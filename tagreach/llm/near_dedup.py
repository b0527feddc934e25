"""Near-duplicate documents by improved consistent weighted sampling.

A document is the weighted set of its five-word shingles: a damped term
frequency times a damped inverse document frequency.  Consistent weighted
sampling draws shingles so that two documents draw the same one with the
probability of their weighted Jaccard similarity.  Documents that agree on all
draws of a band are compared: first by weighted Jaccard similarity, from the
lowest value on that a plain one of 0.8 can have, then by the plain one, so that
a link does not depend on the size of a group.  Documents that share a band with
another class are also compared by their rarest shingles, which loses no match.

Weights lie between 1 and 1.1025.  Passages that very many documents share are
drawn less often, yet the copies of a large group, whose shingles are frequent
for that very reason, meet almost as surely as those of a pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagreach.llm.components import components
from tagreach.llm.tables import Stage, only_ids
from tagreach.llm.totals import summed
from tagreach.llm.words import mix, shingles, small_batches, split_words, text_bytes

SIZE = 5
THRESHOLD = 0.8
# Two documents at the threshold have a weighted similarity of at least 0.754 (see
# ``least_weighted``).  They share one of the bands with a probability of 0.9996, and
# two of them with one of 0.995.
BANDS, ROWS = 20, 4
# Document frequencies are counted in hash buckets, as in Spark ML's HashingTF and IDF:
# a table of fixed size, whatever the corpus.
BUCKET_BITS = 21
# Shingles in less than this share of the documents all weigh the same.
RARE = 1e-3
DAMPING = 0.05
# Texts of pairs are compared in batches of this size.
PAIR_BYTES = 1 << 20
# 64-bit words of the sketch of a text.
SKETCH = 8
_ID_BITS = np.uint64(44)
_ID_MASK = np.uint64((1 << 44) - 1)
_DRAWS = 16


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle id and count of every distinct shingle, text by text."""
    found, text = shingles(split_words(texts), SIZE)
    keys = np.sort((text.astype(np.uint64) << _ID_BITS) | (found >> np.uint64(20)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else \
        np.zeros(0, np.int64)
    return ((keys[new] >> _ID_BITS).astype(np.int64), keys[new] & _ID_MASK,
            np.diff(np.append(new, len(keys))))


def _bucket(found: np.ndarray) -> np.ndarray:
    return (found & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)


def _count(batch: pa.RecordBatch) -> np.ndarray:
    """Documents per bucket, and documents at the end."""
    counts = np.bincount(_bucket(_features(batch.column("text"))[1]),
                         minlength=(1 << BUCKET_BITS) + 1)
    counts[-1] = batch.num_rows
    return counts


def document_counts(texts: DataFrame) -> np.ndarray:
    """Documents per bucket, and all documents at the end."""
    return summed(texts.select("text"), "text", (1 << BUCKET_BITS) + 1, _count)


def inverse_frequencies(counts: np.ndarray) -> np.ndarray:
    """Damped inverse document frequency per bucket."""
    share = np.clip(counts[:-1] / max(counts[-1], 1), RARE, 1)
    return (1 + DAMPING * np.log(share) / np.log(RARE)).astype(np.float16)


def frequency_ranks(counts: np.ndarray) -> np.ndarray:
    """Buckets in steps of rising document frequency, a byte each."""
    return np.minimum(8 * np.log2(1 + counts[:-1]), 255).astype(np.uint8)


@lru_cache(maxsize=1)
def _variates() -> tuple[np.ndarray, ...]:
    """Gamma(2, 1), log Gamma(2, 1) and uniform variates that shingles are hashed to."""
    rng = np.random.default_rng(20)
    r = rng.gamma(2, 1, 1 << _DRAWS).astype(np.float32)
    return r, 1 / r, np.log(rng.gamma(2, 1, 1 << _DRAWS)).astype(np.float32), \
        rng.random(1 << _DRAWS, np.float32)


def _weights(found: np.ndarray, times: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return (1 + DAMPING * (1 - 1 / times.astype(np.float32))) * idf[_bucket(found)].astype(np.float32)


def sample(found: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Draw ``BANDS * ROWS`` shingles of each weighted set and name each band of draws.

    ``first`` tells where each set begins.  A draw is the shingle with the
    smallest value; that value depends on nothing but the shingle and its
    rounded weight, so it stands for both.
    """
    r, inverse, log_c, beta = _variates()
    logs = np.log(weights)
    bands = []
    for band in range(BANDS):
        name = np.full(len(first), band + 1, np.uint64)
        for row in range(ROWS):
            factor = np.uint64(2 * int(mix(np.array([band * ROWS + row + 1], np.uint64))[0] >> 1) + 1
                               & (2**64 - 1))
            draw = (found * factor) >> np.uint64(64 - _DRAWS)
            b = beta[draw]
            t = np.floor(logs * inverse[draw] + b)
            value = log_c[draw] - r[draw] * (t - b + 1)
            least = np.minimum.reduceat(value, first)
            name = mix(name * np.uint64(0x9E3779B97F4A7C15) + least.view(np.uint32))
        bands.append(name)
    return np.stack(bands, 1).view(np.int64)


def _signatures(idf: np.ndarray):
    """Rows of id, digest of the text, and band names (none without words)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = batch.column("text")
            text, found, times = _features(texts)
            owners, first = np.unique(text, return_index=True)
            names: list = [[]] * batch.num_rows
            if len(owners):
                for i, row in zip(owners, sample(found, _weights(found, times, idf.value), first)):
                    names[i] = row
            data, at = text_bytes(texts)
            view = memoryview(data)
            copies = [hashlib.blake2b(view[a:b], digest_size=16).digest()
                      for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "copy": pa.array(copies, pa.binary()),
                "bands": pa.array(names, pa.list_(pa.int64()))})
    return run


def least_weighted(threshold: float) -> float:
    """The lowest weighted similarity of two documents whose plain one is ``threshold``.

    Shared shingles weigh at least 1 on one side and up to ``1 + DAMPING`` times as
    much on the other, where they are repeated; the others weigh the most.
    """
    most = 1 + DAMPING
    return threshold / (threshold * most + (1 - threshold) * most**2)


def _similarities(idf: np.ndarray):
    """Weighted and plain Jaccard similarity of the shingles of the two texts of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(small_batches(batches, "a_text", PAIR_BYTES), "b_text", PAIR_BYTES):
            n = batch.num_rows
            keys, weights, total, heavy = [], [], np.zeros(n, np.int64), np.zeros(n)
            for column in ("a_text", "b_text"):
                text, found, times = _features(batch.column(column))
                keys.append((text.astype(np.uint64) << _ID_BITS) | found)
                weights.append(_weights(found, times, idf.value))
                total += np.bincount(text, minlength=n)
                heavy += np.bincount(text, weights[-1], minlength=n)
            shared, a, b = np.intersect1d(*keys, assume_unique=True, return_indices=True)
            own = (shared >> _ID_BITS).astype(np.int64)
            both = np.bincount(own, minlength=n)
            common = np.bincount(own, np.minimum(weights[0][a], weights[1][b]), minlength=n)
            yield pa.RecordBatch.from_pydict({
                "a": batch.column("a"), "b": batch.column("b"),
                "similarity": pa.array(both / np.maximum(total - both, 1)),
                "weighted": pa.array(common / np.maximum(heavy - common, 1e-9))})
    return run


def _compare(pairs: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """Similarities of each pair ``(a, b)`` of ids."""
    rows = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a")
    rows = rows.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b")
    return rows.select("a", "b", "a_text", "b_text").mapInArrow(
        _similarities(idf), "a long, b long, similarity double, weighted double").groupBy(
        "a", "b").agg(F.max("similarity").alias("similarity"), F.max("weighted").alias("weighted"))


def _sketches(text: np.ndarray, found: np.ndarray, texts: int) -> np.ndarray:
    """For every text and bit, whether an odd number of its shingles fall on the bit.

    The sketches of two texts differ in no more bits than their sets in shingles.
    """
    bits = 64 * SKETCH
    place = (mix(found) % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(text * bits + place, minlength=texts * bits).astype(np.uint8) & 1
    return np.packbits(odd.reshape(texts, bits), axis=1).view(np.int64)


_SETS = f"doc_id long, size int, rarest array<long>, {', '.join(f's{i} long' for i in range(SKETCH))}"


def _sets(ranks: np.ndarray, threshold: float):
    """Rows of id, number of shingles, the rarest of them in order, and the sketch.

    Two texts that reach the threshold share at least one of their rarest shingles:
    in any fixed order of shingles, their first common one stands that early in both.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            n = batch.num_rows
            text, found, _ = _features(batch.column("text"))
            rank = ranks.value[_bucket(found)].astype(np.uint64)
            order = np.lexsort(((rank << _ID_BITS) | found, text))
            size = np.bincount(text, minlength=n)
            place = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)
            early = place <= (size - np.ceil(threshold * size - 1e-9))[text]
            ends = np.cumsum(np.bincount(text[early], minlength=n))
            sketch = _sketches(text, found, n)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "size": pa.array(size.astype(np.int32)),
                "rarest": pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                    pa.array(found[order][early].view(np.int64))),
                **{f"s{i}": pa.array(sketch[:, i]) for i in range(SKETCH)}})
    return run


def _may_match(threshold: float, a: str = "", b: str = "x_") -> Column:
    """Whether the sizes and sketches of two texts allow them to reach the threshold."""
    sizes = F.col(f"{a}size") + F.col(f"{b}size")
    apart = sum(F.bit_count(F.col(f"{a}s{i}").bitwiseXOR(F.col(f"{b}s{i}"))) for i in range(SKETCH))
    return (F.least(f"{a}size", f"{b}size") >= F.greatest(f"{a}size", f"{b}size") * threshold - 1e-6) & (
        apart <= sizes * (1 - threshold) / (1 + threshold) + 1e-6)


def _renamed(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.select(*(F.col(c).alias(c if c == "band" else prefix + c) for c in rows.columns))


def _with_class(rows: DataFrame, roots: DataFrame, column: str = "doc_id",
                name: str = "class") -> DataFrame:
    """Add the class that the document in ``column`` has so far."""
    known = roots.select(F.col("id").alias(column), F.col("root").alias("_root"))
    return rows.join(known, column, "left").withColumn(name, F.coalesce("_root", column)).drop("_root")


def _mixed(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Members, with their class, of the buckets that hold several classes."""
    members = _with_class(buckets, roots)
    several = members.groupBy("band").agg(
        F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("band")
    return members.join(several, "band")


class _Classes:
    """Classes of documents that grow as pairs are compared.

    Pairs within a class need no comparison any more, since links are transitive,
    and no pair is compared twice.  ``sets`` holds the sketch of every text.
    """

    def __init__(self, texts: DataFrame, sets: DataFrame, threshold: float, idf, stage: Stage):
        self.texts, self.threshold, self.idf, self.stage = texts, threshold, idf, stage
        self.sketches = sets.drop("rarest")
        self.roots = stage.spark.createDataFrame([], "id long, root long")
        self.compared = stage.spark.createDataFrame([], "a long, b long")

    def link(self, pairs: DataFrame) -> None:
        """Compare the pairs ``(a, b)`` of different classes and join those that match."""
        apart = _with_class(_with_class(pairs, self.roots, "a", "a_class"), self.roots, "b", "b_class")
        pairs = apart.where("a_class != b_class").select("a", "b").distinct().join(
            self.compared, ["a", "b"], "left_anti")
        for side in ("a", "b"):
            own = _renamed(self.sketches, f"{side}_")
            pairs = pairs.join(own, F.col(side) == F.col(f"{side}_doc_id"))
        pairs = self.stage.keep(pairs.where(_may_match(self.threshold, "a_", "b_")).select(
            "a", "b").distinct())
        if pairs.isEmpty():
            return
        self.compared = self.compared.union(pairs)
        wanted = self.stage.keep(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
        texts = self.stage.keep(only_ids(self.texts, wanted, "doc_id").distinct())
        links = self.stage.keep(_compare(pairs, texts, self.idf).where(
            (F.col("weighted") >= least_weighted(self.threshold) - 1e-3)
            & (F.col("similarity") >= self.threshold)).select(F.col("a").alias("u"), F.col("b").alias("v")))
        if not links.isEmpty():
            self.roots = components(links.union(self.roots.select("id", "root")), self.stage)

    def link_to_first(self, buckets: DataFrame) -> None:
        """Compare the documents of every bucket with its first one.

        Most documents of a large group have the same first one in nearly all
        buckets, so a single comparison settles them.
        """
        first = buckets.groupBy("band").agg(F.min("doc_id").alias("a"))
        met = self.stage.keep(buckets.join(first, "band").where("doc_id != a").select(
            "a", F.col("doc_id").alias("b")).distinct())
        self.link(met.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"))
        self.link(met)

    def link_all(self, buckets: DataFrame) -> None:
        """Compare all pairs of different classes in every bucket that may match.

        One side leaves out the largest class of the bucket, so that a large group
        of near duplicates is never paired with itself.  ``place`` is that of the
        bucket's shingle among those of the document: a pair that matches meets at its
        first common shingle, with enough others behind it on both sides.
        """
        members = self.stage.keep(_mixed(buckets, self.roots).join(self.sketches, "doc_id"))
        largest = members.groupBy("band", "class").agg(F.count("*").alias("n")).groupBy("band").agg(
            F.max_by("class", F.struct("n", "class")).alias("largest"))
        others = _renamed(members.join(largest, "band").where("class != largest").drop("largest"), "x_")
        left = F.least(F.col("size") - F.col("place"), F.col("x_size") - F.col("x_place"))
        self.link(members.join(others, "band").where(
            (F.col("class") != F.col("x_class")) & _may_match(self.threshold)
            & (left >= (F.col("size") + F.col("x_size")) * self.threshold / (1 + self.threshold) - 1e-6)).select(
            F.least("doc_id", "x_doc_id").alias("a"), F.greatest("doc_id", "x_doc_id").alias("b")))


def _roots(buckets: DataFrame, texts: DataFrame, threshold: float, idf, ranks,
           stage: Stage) -> DataFrame:
    """Classes (``id`` and ``root``) of the documents in ``texts``.

    Documents are first compared with the first one of their buckets, which joins
    the copies of a group.  All are then dealt anew by their rarest shingles.  Any two
    that match meet there, whether or not they share a bucket, while documents that
    only have a common passage do not.
    """
    sets = stage.keep(texts.mapInArrow(_sets(ranks, threshold), _SETS))
    classes = _Classes(texts, sets, threshold, idf, stage)
    classes.link_to_first(buckets)
    rare = stage.keep(_mixed(sets.select("doc_id", F.posexplode("rarest").alias("place", "band")),
                             classes.roots).drop("class"))
    classes.link_to_first(rare)
    classes.link_all(rare)
    return classes.roots


def near_duplicates(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Assign every document to its class of near duplicates.

    Returns one row per input row: ``doc_id``, ``group_id`` (the smallest id of
    the class), ``group_size`` (rows) and ``kept`` (the row whose id is
    ``group_id``).  Links are transitive.  Identical texts always share a
    class, empty ones included, and null counts as empty; other texts without
    words match nothing.  Texts of fewer than five words match only texts of
    the same words.  Rows that repeat an id are treated as one document; a row
    without an id is kept and belongs to no class.  Other columns are ignored.
    """
    stage = Stage(spark, "near-duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    named = texts.where("doc_id IS NOT NULL")
    counts = document_counts(texts)
    idf = spark.sparkContext.broadcast(inverse_frequencies(counts))
    ranks = spark.sparkContext.broadcast(frequency_ranks(counts))
    signed = stage.keep(named.mapInArrow(_signatures(idf),
                                         "doc_id long, copy binary, bands array<long>"))
    distinct = stage.keep(signed.groupBy("copy").agg(F.min(F.struct("doc_id", "bands")).alias("s"))
                          .select("copy", "s.*"))
    bands = distinct.select("doc_id", F.explode("bands").alias("band")).distinct()
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    buckets = stage.keep(bands.join(shared, "band").select("band", "doc_id"))
    candidates = only_ids(named, stage.keep(distinct.select("doc_id").distinct()), "doc_id")
    roots = _roots(buckets, candidates, threshold, idf, ranks, stage)
    classes = distinct.select("copy", "doc_id").join(
        roots, F.col("doc_id") == F.col("id"), "left").select(
        "copy", F.coalesce("root", "doc_id").alias("group_id"))
    members = signed.select("doc_id", "copy").join(classes, "copy").select("doc_id", "group_id")
    members = stage.keep(members.groupBy("doc_id").agg(F.min("group_id").alias("group_id"),
                                                       F.count("*").alias("rows")))
    sizes = members.groupBy("group_id").agg(F.sum("rows").alias("group_size"))
    found = members.join(sizes, "group_id").withColumn(
        "copy_number", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).select(
        "doc_id", "group_id", "group_size", (F.col("doc_id") == F.col("group_id")).alias("kept"))
    return found.union(texts.where("doc_id IS NULL").select(
        "doc_id", F.lit(None).cast("long"), F.lit(1).cast("long"), F.lit(True)))
