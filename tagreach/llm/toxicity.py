"""Toxicity of texts by a convolutional classifier.

Every word is embedded by the hash of the word plus that of its first bytes, so
that forms of a known word count too.  Filters over one, two and three words
slide over the whole text, each keeps its strongest response, and a logistic
unit weighs those.  All labelled texts take part in training: in every epoch each
shard of them trains the common model in a Spark task, and the changes are averaged.

The score depends on the text alone.  Thresholds are calibrated by language on the
fifth of the labelled texts that training does not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagreach.llm.tables import Stage
from tagreach.llm.totals import summed
from tagreach.llm.words import Words, small_batches, split_words
from tagreach.operators.catalog import broadcast_if_small

WIDTHS, FILTERS, DIMENSIONS = (1, 2, 3), 8, 12
HASH_BITS, PREFIX_BYTES = 16, 5
# Labelled texts that train one after another; more of them make more shards.
SHARD = 4000
# Most labels that are sent to every task to find their texts (about 20 bytes each).
MAX_BROADCAST_LABELS = 1_000_000
EPOCHS, RATE = 6, 0.05
_BLANK = 1 << HASH_BITS  # stands for the words after the end of a text
# Numbers that travel in one row when the changes of all shards are added up.
_BLOCK = 1 << 14
# Texts are scored in batches of this size: the responses to a word take far more room than it.
SCORE_BYTES = 1 << 20


@dataclass
class Model:
    """``embedding`` by word hash, filters by width, and the output weights."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    offset: float
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5

    def responses(self) -> list[list[np.ndarray]]:
        """What each hash adds to the filters of a width, by place in the filter."""
        return [[self.embedding @ part for part in parts] for parts in self.filters]


def _hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint64(64 - HASH_BITS)
    return ((words.hashes >> shift).astype(np.int32),
            (words.prefixes(PREFIX_BYTES) >> shift).astype(np.int32))


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score_texts(texts: pa.Array, model: Model, responses: list[list[np.ndarray]]) -> np.ndarray:
    """Score whole texts, all words of a batch at once."""
    words = split_words(texts)
    count = np.diff(words.first)
    ends = np.cumsum(np.maximum(count, 1) + len(WIDTHS) - 1)
    begins = ends - np.maximum(count, 1) - len(WIDTHS) + 1
    place = np.arange(len(words.hashes)) + np.repeat(begins - words.first[:-1], count)
    full = np.full((2, ends[-1] if len(ends) else 0), _BLANK, np.int32)
    full[:, place] = _hashes(words)
    edges = np.stack([begins, begins + np.maximum(count, 1)], 1).ravel()
    total = np.full(len(count), model.offset)
    for k, parts in enumerate(responses):
        value = parts[0][full[0]] + parts[0][full[1]]
        for step, part in enumerate(parts[1:], 1):
            value[:-step] += part[full[0, step:]] + part[full[1, step:]]
        strongest = np.maximum.reduceat(value, edges, axis=0)[::2] if len(count) else value
        own = slice(k * FILTERS, (k + 1) * FILTERS)
        total += np.maximum(strongest + model.biases[own], 0) @ model.output[own]
    return _probability(total)


def _seen(batch: pa.RecordBatch) -> np.ndarray:
    """In how many texts of either label each hash stands, and the texts of each label."""
    seen = np.zeros((2, _BLANK + 2), np.int64)
    for label, hashes in zip(batch.column("toxic").to_pylist(), batch.column("hashes")):
        seen[label, np.unique(np.frombuffer(hashes.as_buffer(), np.int32))] += 1
        seen[label, -1] += 1
    return seen.ravel()


def _start(seen: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    """Small random weights; one dimension begins with how far a hash speaks for the label."""
    seen, texts = seen[:, :-1], seen[:, -1]
    odds = np.log((seen[1] + 0.5) / (texts[1] + 1)) - np.log((seen[0] + 0.5) / (texts[0] + 1))
    embedding = rng.normal(0, 0.05, (_BLANK + 1, DIMENSIONS))
    embedding[:, 0] = np.where(seen.sum(0) > 2, np.clip(odds, -1, 4) / 4, 0)
    embedding[_BLANK] = 0
    filters = [rng.normal(0, 0.2, (w, DIMENSIONS, FILTERS)) for w in WIDTHS]
    for parts in filters:
        parts[:, 0] = np.abs(parts[:, 0]) + 0.3
    size = FILTERS * len(WIDTHS)
    return [a.astype(np.float32) for a in (
        embedding, *filters, np.zeros(size), np.full(size, 0.1), np.full(1, -1.0))]


def _model(weights: list[np.ndarray]) -> Model:
    embedding, *filters, biases, output, offset = weights
    return Model(embedding, filters, biases, output, float(offset[0]))


def train(weights: list[np.ndarray], squares: list[np.ndarray],
          texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int],
          rng: np.random.Generator) -> None:
    """Adjust the network text by text, once for each text, with adaptive steps.

    ``texts`` holds the word and prefix hashes of each text, ``squares`` the sums of
    squared slopes so far.  Only the place where a filter responds most gets a share
    of the error.
    """
    embedding, *filters, biases, output, offset = weights

    def step(k: int, where, slope: np.ndarray) -> None:
        squares[k][where] += slope * slope
        weights[k][where] -= RATE * slope / np.sqrt(squares[k][where])

    columns = np.arange(FILTERS)
    for i in rng.permutation(len(texts)):
        pad = np.full(len(WIDTHS) - 1 + (not len(texts[i][0])), _BLANK, np.int32)
        words, prefixes = (np.concatenate([h, pad]) for h in texts[i])
        inputs = embedding[words] + embedding[prefixes]
        places, strongest = [], []
        for parts in filters:
            n = len(words) - len(WIDTHS) + 1
            value = sum(inputs[k:k + n] @ part for k, part in enumerate(parts))
            places.append(value.argmax(0))
            strongest.append(value[places[-1], columns])
        pooled = np.maximum(np.concatenate(strongest) + biases, 0)
        error = _probability(pooled @ output + offset[0]) - labels[i]
        back = error * output * (pooled > 0)
        step(-2, slice(None), error * pooled)
        step(-1, slice(None), np.full(1, error))
        step(-3, slice(None), back)
        used, slopes = [], []
        for k, parts in enumerate(filters):
            own = back[k * FILTERS:(k + 1) * FILTERS]
            if not own.any():
                continue
            for j in range(len(parts)):
                at = places[k] + j
                slope = (parts[j] * own).T
                step(1 + k, j, inputs[at].T * own)
                used += words[at], prefixes[at]
                slopes += slope, slope
        if used:
            rows, which = np.unique(np.concatenate(used), return_inverse=True)
            total = np.zeros((len(rows), DIMENSIONS))
            np.add.at(total, which, np.concatenate(slopes))
            step(0, rows, total)
        embedding[_BLANK] = 0


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list, list]]:
    """Number, texts and labels of each shard; the rows of a shard follow one another."""
    number, texts, labels = None, [], []
    for batch in batches:
        for shard, label, hashes in zip(batch.column("shard").to_pylist(),
                                        batch.column("toxic").to_pylist(), batch.column("hashes")):
            if texts and shard != number:
                yield number, texts, labels
                texts, labels = [], []
            number = shard
            texts.append(tuple(np.frombuffer(hashes.as_py(), np.int32).reshape(2, -1)))
            labels.append(label)
    if texts:
        yield number, texts, labels


def _epoch(rows: DataFrame, state: list[np.ndarray], seed: int) -> list[np.ndarray]:
    """Train every shard from the same ``state``; each number moves by its mean change.

    ``state`` holds the weights and then their squares.  Only shards that changed a
    number count for its mean, so that rare words learn as fast as frequent ones.
    """
    sizes = np.cumsum([a.size for a in state])
    length = -(-sizes[-1] // _BLOCK) * _BLOCK
    shared = rows.sparkSession.sparkContext.broadcast(state)
    schema = "block int, changes binary"

    def packed(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "block": pa.array(list(sums), pa.int32()),
            "changes": pa.array([s.astype(np.float32).tobytes() for s in sums.values()], pa.binary())})

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, length), np.float32)
        for number, texts, labels in _shards(batches):
            own = [a.copy() for a in shared.value]
            half = len(own) // 2
            train(own[:half], own[half:], texts, labels, np.random.default_rng([seed, number]))
            change = np.concatenate([(a - b).ravel() for a, b in zip(own, shared.value)])
            total[0, :len(change)] += change
            total[1, :len(change)] += change != 0
        blocks = total.reshape(2, -1, _BLOCK).swapaxes(0, 1)
        yield packed({i: b for i, b in enumerate(blocks) if b[1].any()})

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, changes in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[block] = sums.get(block, 0.0) + np.frombuffer(
                    changes.as_buffer(), np.float32).astype(np.float64)
        yield packed(sums)

    flat = np.zeros(length)
    for row in rows.mapInArrow(within, schema).repartition("block").mapInArrow(
            across, schema).toLocalIterator():
        change, count = np.frombuffer(row["changes"], np.float32).reshape(2, -1)
        flat[row["block"] * _BLOCK:(row["block"] + 1) * _BLOCK] = change / np.maximum(count, 1)
    shared.destroy()
    return [a + part.reshape(a.shape).astype(np.float32)
            for a, part in zip(state, np.split(flat[:sizes[-1]], sizes[:-1]))]


def best_threshold(scores: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """Middle of the gap at which telling the labels apart makes the fewest errors.

    ``toxic`` and ``clean`` tell how many texts of either label have each score.
    """
    order = np.argsort(scores)
    scores, toxic, clean = scores[order], toxic[order], clean[order]
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate(
        [np.cumsum(clean[::-1])[::-1], [0]])
    edges = np.concatenate([[0], (scores[1:] + scores[:-1]) / 2, [1]])
    best = np.flatnonzero(errors == errors.min())
    return float(edges[best[np.abs(edges[best] - 0.5).argmin()]])


def _hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        words = split_words(batch.column("text"))
        both = np.stack(_hashes(words))
        yield pa.RecordBatch.from_pydict({
            "toxic": batch.column("toxic"), "lang": batch.column("lang"),
            "hashes": pa.array([both[:, a:b].tobytes() for a, b in
                                zip(words.first, words.first[1:])], pa.binary())})


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, seed: int = 8) -> Model:
    """Train on all labelled documents.

    ``docs`` has ``doc_id`` and ``text``, and may have ``lang``; ``labels`` has
    ``doc_id`` and ``toxic`` (0 or 1).  ``usable`` restricts the labels by
    ``doc_id``.  A fifth of the texts, chosen by a hash, calibrates the thresholds
    instead; languages with few of them get the common one.
    Without labels of both kinds the model knows nothing and scores 0.5 at most.
    """
    stage = Stage(docs.sparkSession, "toxicity")
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"))
    if usable is not None:
        known = known.where(usable)
    known = stage.keep(known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    shards = 1 + known.count() // SHARD
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    rows = docs.select("doc_id", "text", lang.cast("string").alias("lang")).join(
        broadcast_if_small(known, MAX_BROADCAST_LABELS), "doc_id").select(
        "text", "lang", "toxic").mapInArrow(_hash_rows, "toxic int, lang string, hashes binary")
    place = F.xxhash64("hashes")
    rows = stage.keep(rows.select(
        "*", (F.pmod(place, F.lit(5)) == 4).alias("held"),
        F.pmod(F.shiftright(place, 8), F.lit(shards)).cast("int").alias("shard")).repartition(
        shards, "shard").sortWithinPartitions("shard", "hashes"))
    training = rows.where("NOT held")
    seen = summed(training.select("toxic", "hashes"), "hashes", 2 * (_BLANK + 2), _seen).reshape(2, -1)
    weights = _start(seen, np.random.default_rng(seed))
    if not seen[:, -1].all():
        model = _model(weights)
        model.output[:] = 0
        model.offset = -1.0 if seen[:, -1].any() else 0.0
        return model
    state = weights + [np.full(a.shape, 1e-3, np.float32) for a in weights]
    for epoch in range(EPOCHS):
        state = _epoch(training, state, seed + epoch)
    model = _model(state[:len(weights)])
    _calibrate(model, rows.where("held"))
    return model


def _calibrate(model: Model, rows: DataFrame) -> None:
    """Set the common threshold and those of languages with at least ten texts of either label."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = shared.value.responses()
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "lang": batch.column("lang"), "toxic": batch.column("toxic"),
                "score": pa.array([_score_hashes(np.frombuffer(h.as_buffer(), np.int32).reshape(2, -1),
                                                 shared.value, responses)
                                   for h in batch.column("hashes")], pa.float64())})

    scored = rows.select("lang", "toxic", "hashes").mapInArrow(
        run, "lang string, toxic int, score double")
    # Scores are told apart to four decimals, so their number does not grow with the texts.
    counts = scored.groupBy(F.coalesce("lang", F.lit("")).alias("lang"), F.round("score", 4).alias("score")).agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).toArrow()
    spoken = np.array(counts.column("lang").to_pylist(), object)
    scores, toxic, clean = (counts.column(c).to_numpy() for c in ("score", "toxic", "clean"))
    if len(scores):
        levels, which = np.unique(scores, return_inverse=True)
        model.threshold = best_threshold(levels, np.bincount(which, toxic), np.bincount(which, clean))
    for name in set(spoken):
        own = spoken == name
        if min(toxic[own].sum(), clean[own].sum()) >= 10:
            model.thresholds[name] = best_threshold(scores[own], toxic[own], clean[own])


def _score_hashes(hashes, model: Model, responses: list[list[np.ndarray]]) -> float:
    pad = np.full(len(WIDTHS) - 1 + (not len(hashes[0])), _BLANK, np.int32)
    words, prefixes = (np.concatenate([h, pad]) for h in hashes)
    n = len(words) - len(WIDTHS) + 1
    pooled = np.concatenate([sum(part[words[k:k + n]] + part[prefixes[k:k + n]]
                                 for k, part in enumerate(parts)).max(0) for parts in responses])
    return float(_probability(np.maximum(pooled + model.biases, 0) @ model.output + model.offset))


def with_scores(docs: DataFrame, model: Model, score: str = "toxicity",
                text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to every row, in place of a column of that name.

    The whole text counts.  Null, empty and wordless texts get the score of a
    text without any known word.
    """
    docs = docs.drop(score)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = shared.value.responses()
        for batch in small_batches(batches, text_column, SCORE_BYTES):
            scores = score_texts(batch.column(text_column), shared.value, responses)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, score])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields,
                                              T.StructField(score, T.DoubleType())]))


def threshold_of(model: Model, lang: Column) -> Column:
    """The calibrated threshold of a row's language."""
    known = [F.lit(x) for pair in model.thresholds.items() for x in pair]
    own = F.try_element_at(F.create_map(*known), F.coalesce(lang, F.lit(""))) if known else F.lit(None)
    return F.coalesce(own, F.lit(model.threshold))
