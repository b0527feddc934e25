"""Word hashes of Arrow text columns, computed on whole batches with NumPy.

A word is a run of ASCII letters and digits and of any non-ASCII characters;
everything else separates words.  ASCII letters are compared in lower case.
Hashes have 64 bits and depend on the word alone, so they agree across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_IN_WORD = (((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))
            | (_BYTES >= 128))
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def spans(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``first[i] ... first[i] + count[i] - 1`` of all ``i``, one after another."""
    before = np.cumsum(count) - count
    return np.repeat(first - before, count) + np.arange(int(count.sum()))


@dataclass
class Words:
    """Words of a batch of texts, in reading order.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end``
    are byte positions in ``data``, the lower-cased UTF-8 of all texts, of which
    text ``i`` takes ``at[i]:at[i + 1]``.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    at: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` (at most 8) bytes of each word."""
        short = np.minimum(self.end - self.start, size)
        return mix((_loads(self.data)[self.start] & _KEEP[short]) + _STEP)


def _loads(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one little-endian number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 of all texts and where each begins; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[at[0]:at[-1]] if body else np.zeros(0, np.uint8)
    return data, at - at[0]


def split_words(texts: pa.Array, in_word: np.ndarray = _IN_WORD) -> Words:
    """Find and hash the words of every text: runs of bytes for which ``in_word`` is true."""
    data, at = text_bytes(texts)
    data = _LOWER[data]
    inside = in_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    filled = at[:-1][np.diff(at) > 0]
    begins[filled] = inside[filled]  # a word never runs on into the next text
    last = at[1:][np.diff(at) > 0] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    loads, length = _loads(data), end - start
    hashes = mix((loads[start] & _KEEP[np.minimum(length, 8)]) + length.astype(np.uint64) * _STEP)
    done, rest = 8, np.flatnonzero(length > 8)
    while len(rest):
        more = loads[start[rest] + done] & _KEEP[np.minimum(length[rest] - done, 8)]
        hashes[rest] = mix(hashes[rest] * _STEP + more)
        done += 8
        rest = rest[length[rest] > done]
    return Words(hashes, np.searchsorted(start, at), start, end, data, at)


def small_batches(batches: Iterable[pa.RecordBatch], column: str,
                  limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the text of each run.

    A text of fewer words has one run of all its words; a text without words
    has none.
    """
    text = words.text
    stop = words.first[1:][text]
    place = np.arange(len(text))
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = words.hashes.copy()
    for k in range(1, size):
        following = np.where(place + k < stop, padded[k:k + len(text)], np.uint64(0))
        total = total * _STEP + following
    whole = (place + size <= stop) | (place == words.first[:-1][text])
    return mix(total[whole]), text[whole]
