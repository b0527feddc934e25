"""Removes every run of bytes that stands earlier in the corpus.

Strings of ``LENGTH`` bytes can only be equal if the smallest hash among the
32-byte grams inside them is.  Texts are cut into pieces, runs of such strings
with one smallest hash, and only pieces whose hash occurs more than once are
looked at.  Pieces of one hash meet in one group.  Equal pieces are one there,
and the Burrows-Wheeler transforms of the different ones are merged to find the
strings that several of them, or places in one of them, share.

Grams that very many pieces have as their smallest, such as those of a common
line, count as larger than all others, so that the pieces are told apart by the
text around it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagreach.llm.suffix_merge import repeated
from tagreach.llm.tables import Stage
from tagreach.llm.totals import bitmap_of
from tagreach.llm.words import _STEP, _loads, mix, small_batches, text_bytes

LENGTH, GRAM = 100, 32
INSIDE = LENGTH - GRAM + 1
BATCH = 2 << 20
LONGEST_PIECE = 1024  # strings in a piece; longer runs are cut
COMMON = 200_000  # a gram that is the smallest this often is common
GROUP_BYTES = 4 << 20
BITS = 26

_PIECE = "hash long, doc_id long, tag long, start long, bytes binary"
_RANGE = "doc_id long, tag long, start long, stop long"


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every window of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[:len(values) - width + done], values[width - done:]) if width > done else values


def _grams(data: np.ndarray) -> np.ndarray:
    """Odd 63-bit hashes of the gram at every place."""
    loads, count = _loads(data), len(data) - GRAM + 1
    total = loads[:count].copy()
    for done in range(8, GRAM, 8):
        total = total * _STEP + loads[done:done + count]
    return mix(total) >> np.uint64(1) | np.uint64(1)


def _smallest(data: np.ndarray, at: np.ndarray,
              common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the gram at every place, and the smallest one within every string.

    0 stands for strings that reach into the next text.
    """
    grams = _grams(data)
    if len(common):
        place = np.minimum(np.searchsorted(common, grams), len(common) - 1)
        grams |= (common[place] == grams).astype(np.uint64) << np.uint64(63)
    least = _sliding(grams, INSIDE, np.minimum)
    own = np.repeat(at[1:], np.diff(at))[:len(least)]
    return grams, np.where(np.arange(len(least)) + LENGTH <= own, least, np.uint64(0))


def _gram_counts(common: np.ndarray):
    """Count, batch by batch, how often each gram is the smallest of a string."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH):
            data, at = text_bytes(batch.column("text"))
            if len(data) < LENGTH:
                continue
            grams, least = _smallest(data, at, common)
            # A gram is the smallest of a string around it if it equals the largest of these values.
            edge = np.zeros(INSIDE - 1, np.uint64)
            around = _sliding(np.concatenate([edge, least, edge]), INSIDE, np.maximum)
            found, count = np.unique(grams[grams == around], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(count)], ["hash", "n"])
    return run


def _pieces(common: np.ndarray, bitmap: np.ndarray):
    """Cut texts into pieces and keep those whose smallest gram may occur elsewhere."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH):
            data, at = text_bytes(batch.column("text"))
            if len(data) < LENGTH:
                continue
            _, least = _smallest(data, at, common)
            begins = np.flatnonzero(np.diff(least, prepend=np.uint64(0)) != 0)
            count = np.diff(begins, append=len(least))
            parts = -(-count // LONGEST_PIECE)
            step = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
            start = np.repeat(begins, parts) + LONGEST_PIECE * step
            stop = np.minimum(start + LONGEST_PIECE, np.repeat(begins + count, parts))
            hashes = least[start]
            bit = hashes & np.uint64((1 << BITS) - 1)
            may = (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
            keep = np.flatnonzero(may & (hashes > 0))
            start, stop = start[keep], stop[keep] + LENGTH - 1
            doc = np.searchsorted(at, start, side="right") - 1
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes[keep].view(np.int64)), batch.column("doc_id").take(pa.array(doc)),
                batch.column("tag").take(pa.array(doc)), pa.array(start - at[doc]),
                pa.array([raw[i:j] for i, j in zip(start.tolist(), stop.tolist())], pa.binary())],
                ["hash", "doc_id", "tag", "start", "bytes"])
    return run


def _periodic(rows: np.ndarray, texts: list[bytes], sizes: np.ndarray,
              hashes: np.ndarray) -> np.ndarray:
    """Of pieces alone with their gram, those that hold it twice and so may repeat within themselves."""
    if not len(rows):
        return rows
    grams = _grams(np.frombuffer(b"".join([texts[i] for i in rows.tolist()]), np.uint8))
    own = np.repeat(hashes[rows].view(np.uint64) & np.uint64((1 << 63) - 1), sizes[rows])
    found = (grams == own[:len(grams)]).astype(np.int64)
    return rows[np.add.reduceat(found, np.cumsum(sizes[rows]) - sizes[rows]) > 1]


def _later(group: pa.Table) -> pa.Table:
    """Ranges of bytes, in the pieces of some grams, that stand earlier too."""
    group = group.sort_by([(c, "ascending") for c in ("doc_id", "tag", "start")])
    names = {c: group.column(c).to_numpy() for c in ("hash", "doc_id", "tag", "start")}
    texts = group.column("bytes").to_pylist()
    first: dict[bytes, int] = {}
    own = np.array([first.setdefault(t, i) for i, t in enumerate(texts)], np.int64)
    row = np.arange(len(texts))
    same = np.ones(len(texts), bool)  # a repeated row of the table is no copy
    for c in ("doc_id", "tag", "start"):
        same &= names[c] == names[c][own]
    copies = row[~same]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ranges = [(copies, np.zeros(len(copies), np.int64), sizes[copies])]
    kept = row[own == row]
    _, alike, times = np.unique(names["hash"][kept], return_inverse=True, return_counts=True)
    kept = np.sort(np.concatenate([kept[times[alike] > 1], _periodic(
        kept[times[alike] == 1], texts, sizes, names["hash"])]))
    if len(kept):
        data = np.frombuffer(b"".join([texts[i] for i in kept.tolist()]), np.uint8)
        ends = np.cumsum(sizes[kept])
        where, interval = repeated(data, ends, LENGTH)
        piece = np.searchsorted(ends, where, side="right")
        offset = where - (ends - sizes[kept])[piece]
        at = names["start"][kept[piece]] + offset
        order = np.lexsort([at, names["tag"][kept[piece]], names["doc_id"][kept[piece]], interval])
        piece, offset, interval, at = (v[order] for v in (piece, offset, interval, at))
        # The earliest place of an interval stays; pieces of one text may overlap in it.
        leads = np.flatnonzero(np.diff(interval, prepend=-1))
        lead = np.repeat(leads, np.diff(leads, append=len(interval)))
        later = at != at[lead]
        for c in ("doc_id", "tag"):
            later |= names[c][kept[piece]] != names[c][kept[piece[lead]]]
        piece, offset = piece[later], offset[later]
        order = np.lexsort([offset, piece])
        piece, offset = piece[order], offset[order]
        new = np.flatnonzero((np.diff(piece, prepend=-1) != 0) | (np.diff(offset, prepend=-2) != 1))
        last = np.append(new[1:], len(piece))[:len(new)] - 1
        ranges.append((kept[piece[new]], offset[new], offset[last] + LENGTH))
    rows, start, stop = (np.concatenate(c) for c in zip(*ranges))
    begin = names["start"][rows]
    return pa.table({"doc_id": names["doc_id"][rows], "tag": names["tag"][rows],
                     "start": begin + start, "stop": begin + stop})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the ranges out of the texts."""
    for batch in small_batches(batches, "text", BATCH):
        out = []
        for text, ranges in zip(batch.column("text"), batch.column("ranges").to_pylist()):
            raw = (text.as_py() or "").encode()
            kept, done, spans = [], 0, []
            for r in sorted((r["start"], r["stop"]) for r in ranges or []):
                if spans and r[0] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], r[1])
                else:
                    spans.append([*r])
            for start, stop in spans:
                kept.append(raw[done:start])
                done = stop
            kept.append(raw[done:])
            out.append((len(raw), spans, b"".join(kept)))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([n for n, _, _ in out], pa.int64()),
            pa.array([n - len(k) for n, _, k in out], pa.int64()),
            pa.array([len(s) for _, s, _ in out], pa.int64()),
            pa.array([hashlib.sha256(k).hexdigest() for _, _, k in out], pa.string()),
            pa.array([s for _, s, _ in out], pa.list_(pa.list_(pa.int64()))),
            pa.array([k for _, _, k in out], pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans", "kept"])


def remove_repeated_bytes(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Remove every byte within a string of 100 bytes that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Strings are judged on the whole input and never cross documents; they may
    cut a character in two.  Returns per row: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs removed), ``kept_sha256``, ``spans`` (start and
    end of each run) and ``kept`` (the bytes left).

    Null texts count as empty, and a null id as smaller than all others.  Rows
    equal in id and text are one document, so they get the same result; rows
    that share only the id are separate documents.  Other columns are ignored.
    """
    stage = Stage(spark, "byte-dedup")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.coalesce(text_column, F.lit("")).alias("text"))
    none = F.lit(-(1 << 63)).cast("long")
    keyed = texts.select(F.coalesce("doc_id", none).alias("doc_id"), "text",
                         F.xxhash64("text").alias("tag"))
    common = np.zeros(0, np.uint64)
    while True:  # a second time only if there are common grams
        grams = stage.keep(keyed.select("text").mapInArrow(
            _gram_counts(common), "hash long, n long").groupBy("hash").agg(
            F.sum("n").alias("n")).where("n > 1"))
        frequent = grams.where(F.col("n") > COMMON).toArrow().column("hash").to_numpy()
        if len(common) or not len(frequent):
            break
        common = np.sort(frequent).view(np.uint64)
    pieces = stage.keep(keyed.mapInArrow(_pieces(common, bitmap_of(grams, BITS)), _PIECE))
    size = pieces.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    groups = -(-size // GROUP_BYTES) or 1
    ranges = pieces.groupBy(F.pmod(F.xxhash64("hash"), F.lit(groups)).alias("group")).applyInArrow(
        _later, _RANGE).groupBy("doc_id", "tag").agg(
        F.collect_list(F.struct("start", "stop")).alias("ranges"))
    return keyed.join(ranges, ["doc_id", "tag"], "left").select(
        F.nullif("doc_id", none).alias("doc_id"), "text", "ranges").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
              "spans array<array<long>>, kept binary")
