"""How two vocabularies cut the same texts, and which of their tokens belong together.

Documents are aligned in runs of a few megabytes of text.  A run keeps its
documents as numbers of aligned stretches, and notes for every pair of linked
ids how many of its documents hold it.  These notes are split by the last bits
of the A id into sorted, compressed parts.

The parts of equal bits are then merged through a heap, a limited number of runs
at a time, until one table holds the counts of the whole corpus.  Within it the
pairs of an A id lie together, so its highest count is known as soon as they
have passed.  The counts flow back the same way, from each merged part to the
runs that it came from, and there to the documents.  Frequent ids make no large
groups, because every run sends a pair only once.
"""

from __future__ import annotations

import hashlib
import heapq
import secrets
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tagreach.llm.tables import Stage
from tagreach.llm.token_links import aligner, stretches_of
from tagreach.llm.words import small_batches, spans

RUN_BYTES = 4 << 20
RADIX_BITS = 6
FAN_IN = 512  # runs merged at a time

_RUN = ("run long, docs array<long>, sizes array<long>, digests array<string>, words binary, "
        "link_counts binary, links binary, parts array<binary>")
_PART = "run long, radix int, pairs binary"
_ANSWER = "run long, radix int, pairs binary, answers binary"
_RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
           "count_sum long, groups_sha256 string")


def _packed(*columns: np.ndarray) -> bytes:
    return zstandard.compress(np.stack(columns).astype("<i8").tobytes(), 1)


def _unpacked(raw: pa.Scalar, columns: int = 1) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(raw.as_buffer()), "<i8").reshape(columns, -1)


def _pack_run(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    """Ascending pairs, as differences that compress well, and their counts."""
    return _packed(np.diff(pairs, prepend=0), counts)


def _unpack_run(raw: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = _unpacked(raw, 2)
    return np.cumsum(steps), counts


def merge(runs: list[tuple[np.ndarray, np.ndarray]],
          side: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge sorted runs of pairs and counts; yield the summed pairs of one A id after another.

    A pair is an A id times ``side``, the number of B ids, plus a B id.
    """
    ids, cuts = [], []
    for pairs, _ in runs:
        begins = np.flatnonzero(np.diff(pairs // side, prepend=-1))
        ids.append((pairs[begins] // side).tolist())
        cuts.append([*begins.tolist(), len(pairs)])
    heap = [(own[0], run, 0) for run, own in enumerate(ids) if own]
    heapq.heapify(heap)
    while heap:
        current, pieces = heap[0][0], []
        while heap and heap[0][0] == current:
            _, run, k = heap[0]
            pieces.append([column[cuts[run][k]:cuts[run][k + 1]] for column in runs[run]])
            if k + 1 < len(ids[run]):
                heapq.heapreplace(heap, (ids[run][k + 1], run, k + 1))
            else:
                heapq.heappop(heap)
        pairs, place = np.unique(np.concatenate([p for p, _ in pieces]), return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, place, np.concatenate([c for _, c in pieces]))
        yield pairs, counts


def _runs(a_path: str, b_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", RUN_BYTES):
            known = aligner(a_path, b_path)
            texts = [stretches_of(t) for t in batch.column("text").to_pylist()]
            doc = np.repeat(np.arange(len(texts)), list(map(len, texts)))
            number = known.number(list(chain.from_iterable(texts)))
            keep = ~np.isin(doc, doc[number < 0])
            doc = doc[keep]
            used, word = np.unique(number[keep], return_inverse=True)
            ends = np.searchsorted(doc, np.arange(len(texts) + 1))
            totals = np.concatenate([np.zeros((1, 4), np.int64),
                                     np.cumsum(known.sizes[used][word], axis=0)])
            names = [known.groups[i] for i in used.tolist()]
            spelled = list(map(names.__getitem__, word.tolist()))
            digests = [hashlib.sha256("".join(spelled[i:j])[:-1].encode()).hexdigest()
                       if i < j else "" for i, j in zip(ends.tolist(), ends[1:].tolist())]
            # Pairs in order of the last bits of the A id, then of the whole A id, then of the B id.
            count = known.first[used + 1] - known.first[used]
            a, b = np.divmod(known.links[spans(known.first[used], count)], known.b_size)
            room = ((known.a_size >> RADIX_BITS) + 1) * known.b_size
            pairs, link = np.unique(
                (a & ((1 << RADIX_BITS) - 1)) * room + (a >> RADIX_BITS) * known.b_size + b,
                return_inverse=True)
            # Every pair once per document.
            own, seen = np.divmod(np.unique(doc * (len(used) + 1) + word), len(used) + 1)
            held = np.repeat(own, count[seen]) * (len(pairs) + 1) + link[
                spans((np.cumsum(count) - count)[seen], count[seen])]
            documents = np.bincount(np.unique(held) % (len(pairs) + 1), minlength=len(pairs))
            cuts = np.searchsorted(pairs, np.arange((1 << RADIX_BITS) + 1) * room)
            columns = {
                "run": secrets.randbits(63), "docs": batch.column("doc_id").to_pylist(),
                "sizes": (totals[ends[1:]] - totals[ends[:-1]]).ravel(), "digests": digests,
                "words": _packed(word), "link_counts": _packed(count), "links": _packed(link),
                "parts": [_pack_run(pairs[i:j] % room, documents[i:j])
                          for i, j in zip(cuts, cuts[1:])],
            }
            # The documents of the words are given by the sizes of their texts.
            columns["sizes"] = np.concatenate([columns["sizes"], np.diff(ends)])
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(columns.values(), _RUN_TYPES)], list(columns))
    return run


_RUN_TYPES = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.string()),
              pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.binary())]


def _merged(side: int):
    """Merge the runs of one group into one run."""
    def run(key: tuple, group: pa.Table) -> pa.Table:
        found = list(merge([_unpack_run(r) for r in group.column("pairs")], side))
        empty = [np.zeros(0, np.int64)]
        pairs, counts = (np.concatenate([f[i] for f in found] or empty) for i in (0, 1))
        return pa.table({"run": pa.array([key[0].as_py()], pa.int64()),
                         "radix": pa.array([key[1].as_py()], pa.int32()),
                         "pairs": pa.array([_pack_run(pairs, counts)], pa.binary())})
    return run


def _with_maxima(side: int):
    """Answer each pair of the corpus with its count, doubled, plus 1 if no count of its A id is higher."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers = []
            for raw in batch.column("pairs"):
                pairs, counts = _unpack_run(raw)
                begins = np.flatnonzero(np.diff(pairs // side, prepend=-1))
                highest = np.maximum.reduceat(counts, begins) if len(pairs) else counts
                best = counts == np.repeat(highest, np.diff([*begins, len(pairs)]))
                answers.append(_packed(2 * counts + best))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(answers, pa.binary())],
                                             ["run", "radix", "pairs", "answers"])
    return run


def _answered(runs: pa.Table, merged: pa.Table) -> pa.Table:
    """Hand the answers of a merged run back to the runs that it came from."""
    pairs, _ = _unpack_run(merged.column("pairs")[0])
    answers = _unpacked(merged.column("answers")[0])[0]
    return pa.table({
        "run": runs.column("run"), "radix": runs.column("radix"), "pairs": runs.column("pairs"),
        "answers": pa.array([_packed(answers[np.searchsorted(pairs, _unpack_run(r)[0])])
                             for r in runs.column("pairs")], pa.binary())})


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the answers of a run over the links of each of its documents."""
    for batch in batches:
        for row in range(batch.num_rows):
            run = {name: batch.column(name)[row] for name in batch.schema.names}
            answers = np.concatenate([_unpacked(part["answers"])[0] for part in run["found"]])
            word, count, link = (_unpacked(run[n])[0] for n in ("words", "link_counts", "links"))
            ends = np.concatenate([[0], np.cumsum(count)])
            docs = run["docs"].values
            sizes = run["sizes"].values.to_numpy()
            last = np.cumsum(sizes[4 * len(docs):])
            columns = [docs, *(pa.array(c) for c in sizes[:4 * len(docs)].reshape(-1, 4).T)]
            for amount in (answers & 1, answers >> 1):
                of_stretch = np.diff(np.concatenate([[0], np.cumsum(amount[link])])[ends])
                total = np.concatenate([[0], np.cumsum(of_stretch[word])])
                columns.append(pa.array(np.diff(total[last], prepend=0)))
            yield pa.RecordBatch.from_arrays(
                [*columns, run["digests"].values],
                [field.split()[0] for field in _RESULT.split(", ")])


def token_alignment(spark: SparkSession, docs: DataFrame, a_path: str, b_path: str,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens of two vocabularies in every document.

    ``a_path`` is a byte-level BPE vocabulary (JSON), ``b_path`` a sentence-piece
    model.  Returns per row of ``docs``: ``doc_id``, the tokens of each side
    (``n_a``, ``n_b``), ``n_groups``, ``n_links``, ``n_best`` (links whose pair of
    ids is in as many documents as any pair of the same A id), ``count_sum`` (over
    links, how many documents hold the pair) and ``groups_sha256``, a digest of
    the groups.  Null and empty texts, and texts that a side does not give back
    byte by byte, have no tokens: zeros and an empty digest.  Repeated rows count
    one by one.  Other columns are ignored.
    """
    stage = Stage(spark, "token-alignment")
    runs = stage.keep(docs.select(F.col(id_column).cast("long").alias("doc_id"),
                                  F.col(text_column).alias("text")).mapInArrow(
        _runs(a_path, b_path), _RUN), compression="uncompressed")
    side = SentencePieceProcessor(model_file=b_path).get_piece_size()
    parts = runs.select("run", F.posexplode("parts").alias("radix", "pairs"))
    below, count = [], runs.count()
    while not below or count > 1:
        count = -(-count // FAN_IN) or 1
        parts = parts.withColumn("into", F.pmod(F.xxhash64("run"), F.lit(count)))
        below.append(parts)
        parts = stage.keep(parts.groupBy("into", "radix").applyInArrow(_merged(side), _PART),
                           compression="uncompressed")
    answers = parts.mapInArrow(_with_maxima(side), _ANSWER)
    for parts in reversed(below):
        answers = parts.groupBy("into", "radix").cogroup(
            answers.groupBy("run", "radix")).applyInArrow(_answered, _ANSWER)
    found = answers.groupBy("run").agg(
        F.array_sort(F.collect_list(F.struct("radix", "answers"))).alias("found"))
    return runs.drop("parts").join(found, "run").mapInArrow(_documents, _RESULT)
