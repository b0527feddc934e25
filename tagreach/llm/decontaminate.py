"""Passages of evaluation sets found in a corpus, also when reworded.

The items of an evaluation set are cut into passages and turned into TF-IDF
vectors, with document frequencies taken from the whole corpus.  A randomised
singular value decomposition, computed by Spark, gives the latent space of
these passages.  Windows of every document are projected into it, and windows
whose cosine to a passage is high are compared word by word: the longest common
subsequence must cover most of the passage, and its answer must be there.

An evaluation set is handled in blocks of items, so that what each worker holds
of it stays bounded; every block is searched for in all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagreach.llm.tables import Stage
from tagreach.llm.totals import summed
from tagreach.llm.words import small_batches, split_words

PASSAGE_WORDS = 60
WINDOW, STRIDE = 64, 32
BLOCK_PASSAGES = 1000
RANK, ENERGY, ROUNDS = 256, 0.95, 3
# Weight of words that nearly all documents hold.  It is above 0, so that a passage whose
# every word is frequent, as in a large group of copies, still has a direction.
LEAST_WEIGHT = 0.5
COSINE, LEAST_NORM = 0.35, 0.3
OVERLAP, ANSWER = 0.6, 0.5
_SLOTS = 22
FOUND = ("doc_id long, item_id long, cosine double, overlap double, first_word long, words long")


@dataclass
class Index:
    """Latent space of a block of passages.

    ``words`` are the sorted hashes of the passages' words, ``weights`` their
    inverse document frequencies and ``axes`` their latent vectors; ``latent``
    are the passages.
    """

    words: np.ndarray
    weights: np.ndarray
    axes: np.ndarray
    latent: np.ndarray
    items: np.ndarray
    texts: list[np.ndarray]
    answers: list[np.ndarray]


class _Lookup:
    """Number of each known word, -1 for others; a bit per hash slot spares most searches."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.slots = np.zeros(1 << _SLOTS, bool)
        self.slots[words >> np.uint64(64 - _SLOTS)] = True

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the known words, and their numbers."""
        place = np.flatnonzero(self.slots[hashes >> np.uint64(64 - _SLOTS)])
        number = np.searchsorted(self.words, hashes[place])
        known = self.words[np.minimum(number, len(self.words) - 1)] == hashes[place]
        return place[known], number[known]


def _passages(rows: list) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Words of each passage of the items, and of its answer (none if the item has none)."""
    items, texts, answers = [], [], []
    words = split_words(pa.array([r["text"] for r in rows], pa.string()))
    replies = split_words(pa.array([r["answer"] for r in rows], pa.string()))
    for i, row in enumerate(rows):
        own = words.hashes[words.first[i]:words.first[i + 1]]
        reply = replies.hashes[replies.first[i]:replies.first[i + 1]]
        parts = max(1, round(len(own) / PASSAGE_WORDS))
        for part in np.array_split(own, parts):
            if len(part):
                items.append(row["item_id"])
                texts.append(part)
                answers.append(reply)
    return np.array(items, np.int64), texts, answers


def _frequencies(texts: DataFrame, words: np.ndarray) -> np.ndarray:
    """Documents with each word, and all documents at the end."""
    def count(batch: pa.RecordBatch) -> np.ndarray:
        found = split_words(batch.column("text"))
        place, number = _Lookup(words)(found.hashes)
        pairs = np.unique(found.text[place] * len(words) + number)
        return np.append(np.bincount(pairs % len(words), minlength=len(words)), batch.num_rows)

    return summed(texts, "text", len(words) + 1, count)


def _decompose(spark: SparkSession, vectors: list[tuple[np.ndarray, np.ndarray]],
               size: int) -> np.ndarray:
    """Right singular vectors that hold most of the matrix of ``vectors``.

    Randomised subspace iteration: each round multiplies a thin matrix by the
    passages and back, summed over Spark's partitions; only thin matrices of
    ``size`` rows reach the driver.
    """
    rank = min(RANK, len(vectors), size)
    rows = spark.createDataFrame(
        [(at.astype(np.int32).tobytes(), w.astype(np.float32).tobytes()) for at, w in vectors],
        "at binary, weights binary").repartition(4)
    thin = np.linalg.qr(np.random.default_rng(7).normal(size=(size, rank)))[0]
    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast(thin.astype(np.float32))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, rank), np.float32)
            for batch in batches:
                for at, weights in zip(*batch.columns):
                    at = np.frombuffer(at.as_buffer(), np.int32)
                    weights = np.frombuffer(weights.as_buffer(), np.float32)
                    total[at] += weights[:, None] * (weights @ shared.value[at])
            yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})

        total = sum(np.frombuffer(r["part"], np.float32).reshape(size, rank).astype(np.float64)
                    for r in rows.mapInArrow(multiply, "part binary").toLocalIterator())
        energy, turn = np.linalg.eigh((thin.T @ total + total.T @ thin) / 2)
        best = thin @ turn[:, ::-1]
        thin = np.linalg.qr(total)[0]
    energy = np.maximum(energy[::-1], 0)
    enough = np.searchsorted(np.cumsum(energy), ENERGY * energy.sum()) + 1
    return best[:, :enough].astype(np.float32)


def build_index(spark: SparkSession, texts: DataFrame, rows: list) -> Index | None:
    """Index a block of items; None if they hold no word."""
    items, passages, answers = _passages(rows)
    if not len(items):
        return None
    words = np.unique(np.concatenate(passages))
    counts = _frequencies(texts, words)
    share = (counts[:-1] + 0.5) / (counts[-1] + 1)
    weights = np.maximum(-np.log(share), LEAST_WEIGHT).astype(np.float32)
    vectors = []
    for passage in passages:
        place, number = _Lookup(words)(passage)
        at, times = np.unique(number, return_counts=True)
        vectors.append((at, weights[at] * (1 + np.log(times))))
    # Of equal length, so that passages of frequent words shape the space as much as others.
    axes = _decompose(spark, [(at, w / np.linalg.norm(w)) for at, w in vectors], len(words))
    latent = np.stack([w.astype(np.float32) @ axes[at] for at, w in vectors])
    return Index(words, weights, axes, latent, items, passages, answers)


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        match = row & places.get(word, 0)
        if match:
            row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


def _search(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: Index = shared.value
        lookup = _Lookup(index.words)
        lengths = np.linalg.norm(index.latent, axis=1)
        least = LEAST_NORM * lengths[lengths > 0].min(initial=np.inf)
        for batch in small_batches(batches, "text"):
            words = split_words(batch.column("text"))
            ids = batch.column("doc_id").to_pylist()
            place, number = lookup(words.hashes)
            text = words.text[place]
            # Strips of STRIDE words; a window is a strip and the next one of the same text.
            strips = np.concatenate([[0], np.cumsum(np.diff(words.first) // STRIDE + 2)])
            strip = strips[text] + (place - words.first[text]) // STRIDE
            power = np.bincount(strip, index.weights[number] ** 2, strips[-1])
            # A projection is never longer than the vector, so short vectors can be left out.
            rough = np.flatnonzero(np.sqrt(power[:-1]) + np.sqrt(power[1:]) >= least)
            out: dict[tuple, tuple] = {}
            for some in np.array_split(rough, len(rough) // 20000 + 1):
                if not len(some):
                    continue
                used = np.unique(np.concatenate([some, some + 1]))
                a, b = np.searchsorted(strip, used), np.searchsorted(strip, used + 1)
                sums = np.zeros((len(used), index.axes.shape[1]), np.float32)
                filled = b > a
                if filled.any():
                    first, last = a[filled][0], b[filled][-1]
                    inside = np.isin(strip[first:last], used)
                    known = index.weights[number[first:last][inside], None] * \
                        index.axes[number[first:last][inside]]
                    begin = np.concatenate([[0], np.cumsum((b - a)[filled])[:-1]])
                    sums[filled] = np.add.reduceat(known, begin, axis=0)
                window = sums[np.searchsorted(used, some)] + sums[np.searchsorted(used, some + 1)]
                norm = np.linalg.norm(window, axis=1)
                product = window @ index.latent.T
                near = (product >= COSINE * norm[:, None] * lengths) & (
                    norm[:, None] >= LEAST_NORM * lengths) & (lengths > 0)
                for w, p in zip(*np.nonzero(near)):
                    doc = int(np.searchsorted(strips, some[w], side="right")) - 1
                    passage = index.texts[p]
                    start = max(0, int(some[w] - strips[doc]) * STRIDE - len(passage) // 2)
                    stop = start + WINDOW + len(passage)
                    region = words.hashes[words.first[doc]:words.first[doc + 1]][start:stop]
                    overlap = common_words(passage, region) / len(passage)
                    answer = index.answers[p]
                    if overlap < OVERLAP or len(answer) and np.isin(answer, region).mean() < ANSWER:
                        continue
                    key = (doc, int(index.items[p]))
                    row = (overlap, float(product[w, p] / (norm[w] * lengths[p])), start, len(region))
                    out[key] = max(row, out.get(key, row))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([ids[d] for d, _ in out], pa.int64()),
                "item_id": pa.array([i for _, i in out], pa.int64()),
                "cosine": pa.array([r[1] for r in out.values()], pa.float64()),
                "overlap": pa.array([r[0] for r in out.values()], pa.float64()),
                "first_word": pa.array([r[2] for r in out.values()], pa.int64()),
                "words": pa.array([r[3] for r in out.values()], pa.int64())})
    return run


def leaked_passages(spark: SparkSession, docs: DataFrame, items: DataFrame,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the documents that hold items of an evaluation set.

    ``items`` has ``item_id`` and ``text``, and may have ``answer``.  Returns
    one row per document and item found: ``doc_id``, ``item_id``, ``cosine`` in
    the latent space, ``overlap`` (share of the passage's words found in order)
    and the region of the document, as ``first_word`` and ``words``.  Null and
    empty texts hold nothing.  Repeated rows are reported once; documents and
    items without an id are left out.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.col(text_column).alias("text"))
    answer = F.col("answer") if "answer" in items.columns else F.lit(None)
    known = Stage(spark, "decontaminate").keep(items.where("item_id IS NOT NULL").select(
        F.col("item_id").cast("long").alias("item_id"), "text",
        answer.cast("string").alias("answer")).distinct())
    found = spark.createDataFrame([], FOUND)
    block: list = []
    rows = known.orderBy("item_id", "text").toLocalIterator()
    for row in rows:
        block.append(row)
        if len(block) == BLOCK_PASSAGES:
            found = found.union(_found_in(spark, texts, block))
            block = []
    if block:
        found = found.union(_found_in(spark, texts, block))
    return found.where("doc_id IS NOT NULL").groupBy("doc_id", "item_id").agg(
        F.max_by(F.struct("cosine", "overlap", "first_word", "words"),
                 F.struct("overlap", "cosine", "first_word")).alias("best")).select(
        "doc_id", "item_id", "best.*")


def _found_in(spark: SparkSession, texts: DataFrame, block: list) -> DataFrame:
    index = build_index(spark, texts.select("text"), block)
    if index is None:
        return spark.createDataFrame([], FOUND)
    return texts.mapInArrow(_search(spark.sparkContext.broadcast(index)), FOUND)
