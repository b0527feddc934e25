"""Merged Burrows-Wheeler transforms of short texts, up to a given depth.

Every shard of the texts has a transform of its own: its suffixes in order, the
byte before each, and where the suffix that begins with that byte stands.  The
shards are interleaved step by step.  After ``h`` steps the interleaved suffixes
are in order of their first ``h`` bytes, and every interval of equal ones is
known, that is, where the common prefix is shorter than ``h``.  The next step
reads only the byte before each suffix.  A suffix that is alone in its interval
stays alone with any byte before it, so it takes no part in later steps.
"""

from __future__ import annotations

import numpy as np

SHARD = 1 << 19


def transform(data: np.ndarray, ends: np.ndarray,
              depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix order of a shard, the byte before each suffix, and the place of that longer suffix.

    ``ends`` are the ends of its texts.  Only the first ``depth`` bytes need to be
    in order.  Suffixes stop at the end of their text,
    which comes before all bytes; equal ones keep the order of the texts.  The
    byte before the start of a text is -1.
    """
    size = len(data)
    stop = np.repeat(ends, np.diff(ends, prepend=0))
    key, step = np.zeros(size, np.int64), 7  # seven bytes fit into one number
    for ahead in range(step):
        letters = np.concatenate([data[ahead:].astype(np.int64) + 1, np.zeros(min(ahead, size), np.int64)])
        key = key * 257 + np.where(np.arange(size) + ahead < stop, letters[:size], 0)
    rank = np.unique(key, return_inverse=True)[1] + 1
    while step < min(size, depth):
        ahead = np.arange(size) + step
        inside = ahead < stop
        following = np.where(inside, rank[np.minimum(ahead, size - 1)], 0)
        _, new = np.unique(rank * (max(int(rank.max()), 1) + 1) + following, return_inverse=True)
        if int(new.max(initial=0)) == int(rank.max()) - 1:
            break
        rank, step = new + 1, 2 * step
    order = np.argsort(rank, kind="stable")
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    first = np.zeros(size, bool)
    first[np.concatenate([[0], ends[:-1]])] = True
    before = np.where(first[order], -1, data[order - 1].astype(np.int16)).astype(np.int16)
    return order, before, np.where(before < 0, -1, place[order - 1])


def repeated(data: np.ndarray, ends: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``depth`` bytes, within one text, stand elsewhere too.

    Returns the places in ``data`` and, for each, the number of its interval.
    """
    cuts = [0]
    while cuts[-1] < len(data):  # shards of whole texts
        k = np.searchsorted(ends, cuts[-1] + SHARD, side="right")
        cuts.append(int(ends[min(max(k - 1, np.searchsorted(ends, cuts[-1], side="right")),
                                 len(ends) - 1)]))
    shards = [(a, *transform(data[a:b], ends[(ends > a) & (ends <= b)] - a, depth))
              for a, b in zip(cuts, cuts[1:])]
    where = np.concatenate([a + order for a, order, _, _ in shards])
    before = np.concatenate([b for _, _, b, _ in shards])
    longer = np.concatenate([a + to for a, _, _, to in shards])
    # Interleaved suffixes, as places in the shards' transforms; after one step in order of one byte.
    at = np.argsort(data[where], kind="stable")
    interval = np.cumsum(np.diff(data[where[at]], prepend=data[where[at[:1]]]) != 0)
    for _ in range(depth - 1):
        on = before[at] >= 0
        at, interval = at[on], interval[on]
        letter = before[at].astype(np.uint8)
        order = np.argsort(letter, kind="stable")
        at, interval, letter = longer[at[order]], interval[order], letter[order]
        new = np.ones(len(at) + 1, bool)
        new[1:-1] = (interval[1:] != interval[:-1]) | (letter[1:] != letter[:-1])
        shared = ~(new[:-1] & new[1:])
        at, interval = at[shared], np.cumsum(new[:-1])[shared]
    return where[at], interval
