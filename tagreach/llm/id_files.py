"""Files of token ids in canonical Huffman code.

The codes come from the counts of all ids in the corpus and have a limited
length, so one table lookup decodes an id.  Documents follow one another in
order of their ids, in independent blocks of at most ``BLOCK_IDS`` ids; only a
longer document makes a longer block.  A block notes at which bit every
``STRIDE``-th id begins.  Decoding can start at each of these places, and does
so at all of them at once.

A folder of files holds ``blocks`` (Parquet, one row per block, in folders by
range of document ids) and ``codes`` (the length of each id's code).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagreach.llm.tables import Stage
from tagreach.llm.tokens import encoder
from tagreach.llm.totals import summed
from tagreach.llm.words import small_batches

END_ID = 0
LONGEST_CODE = 17
BLOCK_IDS, STRIDE = 1 << 18, 256
IDS = 1 << 16  # ids are below this
BLOCKS = "part int, docs array<long>, tokens array<int>, marks binary, code binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Best code lengths of at most ``longest`` bits, by package merging; 0 for unused ids."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids need codes of more than {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    single, packages = [], np.zeros(0, np.int64)
    for _ in range(longest):
        values = np.concatenate([leaves, packages])
        rank = np.argsort(values, kind="stable")
        single.append(rank < len(leaves))
        values = values[rank]
        packages = values[0:len(values) // 2 * 2:2] + values[1::2]
    take = 2 * len(leaves) - 2
    for leaf in reversed(single):
        chosen = int(leaf[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length and id, each one more than the last."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    size = lengths[order].astype(np.int64)
    room = np.concatenate([[0], np.cumsum(1 << (LONGEST_CODE - size))[:-1]])
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = room >> (LONGEST_CODE - size)
    return codes


def encode_block(ids: np.ndarray, lengths: np.ndarray,
                 codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bit places of every ``STRIDE``-th id, and the code bits in big-endian words."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    begin = ends - size
    word = begin >> 5
    shifted = codes[ids] << (64 - (begin & 31) - size).astype(np.uint64)
    first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
    joined = np.bitwise_or.reduceat(shifted, first)
    out = np.zeros(int(ends[-1] >> 5) + 3, np.uint32)
    out[word[first]] = (joined >> np.uint64(32)).astype(np.uint32)
    out[word[first] + 1] |= (joined & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return begin[::STRIDE].astype("<u4"), out.astype(">u4")


def decode_block(count: int, marks: np.ndarray, words: np.ndarray, ids: np.ndarray,
                 sizes: np.ndarray) -> np.ndarray:
    """Decode a block from all its marks at once; ``ids`` and ``sizes`` are the lookup table."""
    words = words.astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    at = marks.astype(np.int64)
    out = np.zeros((STRIDE, len(at)), np.uint32)
    rest = count - STRIDE * (len(at) - 1)
    for k in range(min(STRIDE, count)):
        if k == rest:
            at = at[:-1]
        code = (pairs[at >> 5] << (at & 31).astype(np.uint64)) >> np.uint64(64 - LONGEST_CODE)
        out[k, :len(at)] = ids[code]
        at = at + sizes[code]
    return out.T.ravel()[:count]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Id and code length for every possible next ``LONGEST_CODE`` bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    times = 1 << (LONGEST_CODE - lengths[order].astype(np.int64))
    ids, sizes = np.repeat(order, times), np.repeat(lengths[order], times)
    spare = (1 << LONGEST_CODE) - len(ids)
    return np.pad(ids, (0, spare)).astype(np.uint32), np.pad(sizes, (0, spare)).astype(np.int64)


def _tokenise(vocabulary: str):
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 20):
            encode = encoder(vocabulary).encode
            ids = [np.frombuffer(encode(t.as_py()) + end, "<u4") for t in batch.column("text")]
            if max(i.max() for i in ids) >= IDS:
                raise ValueError(f"the vocabulary has ids from {IDS} on")
            yield pa.RecordBatch.from_pydict({
                "part": batch.column("part"), "doc_id": batch.column("doc_id"),
                "ids": pa.array([i.astype("<u2").tobytes() for i in ids], pa.binary())})
    return run


def _count(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("ids")
    return sum((np.bincount(np.frombuffer(i.as_buffer(), "<u2"), minlength=IDS) for i in column),
               np.zeros(IDS, np.int64))


def _encode(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = canonical_codes(lengths)
        part, docs, pieces = None, [], []

        def block() -> pa.RecordBatch:
            marks, code = encode_block(np.concatenate(pieces), lengths, codes)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "docs": pa.array([docs], pa.list_(pa.int64())),
                "tokens": pa.array([[len(p) for p in pieces]], pa.list_(pa.int32())),
                "marks": pa.array([marks.tobytes()], pa.binary()),
                "code": pa.array([code.tobytes()], pa.binary())})

        for batch in batches:
            for own, doc, raw in zip(batch.column("part").to_pylist(),
                                     batch.column("doc_id").to_pylist(), batch.column("ids")):
                ids = np.frombuffer(raw.as_buffer(), "<u2")
                if pieces and (own != part or sum(map(len, pieces)) + len(ids) > BLOCK_IDS):
                    yield block()
                    docs, pieces = [], []
                part = own
                docs.append(doc)
                pieces.append(ids)
        if pieces:
            yield block()
    return run


def write_ids(spark: SparkSession, docs: DataFrame, vocabulary: str, folder: str,
              id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the token ids of all documents, each with an end id, to ``folder``.

    Null texts count as empty.  Documents are written in ascending order of
    their ids, those without an id first.  Other columns are ignored.
    """
    stage = Stage(spark, "id-files")
    ordered = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                          F.col(text_column).alias("text")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    ids = stage.keep(ordered.mapInArrow(_tokenise(vocabulary), "part int, doc_id long, ids binary"),
                     compression="zstd")
    lengths = code_lengths(summed(ids.select("ids"), "ids", IDS, _count))
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").write.parquet(f"{folder}/codes")
    ids.mapInArrow(_encode(lengths), BLOCKS).write.partitionBy("part").option(
        "compression", "uncompressed").parquet(f"{folder}/blocks")


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents back: ``doc_id`` and ``ids``, little-endian unsigned 32-bit numbers."""
    lengths = np.frombuffer(spark.read.parquet(f"{folder}/codes").first()["lengths"], np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in batches:
            for docs, tokens, marks, code in zip(*(batch.column(c) for c in
                                                   ("docs", "tokens", "marks", "code"))):
                ends = np.cumsum(tokens.values.to_numpy())
                found = decode_block(int(ends[-1]), np.frombuffer(marks.as_buffer(), "<u4"),
                                     np.frombuffer(code.as_buffer(), ">u4"), *table).astype("<u4")
                yield pa.RecordBatch.from_pydict({"doc_id": docs.values, "ids": pa.array(
                    [found[a:b].tobytes() for a, b in zip([0, *ends], ends)], pa.binary())})

    schema = BLOCKS.replace("part int, ", "")
    return spark.read.schema(schema).parquet(f"{folder}/blocks").mapInArrow(
        run, "doc_id long, ids binary")
