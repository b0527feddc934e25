"""Tries of phrases as double arrays, walked from all places of a text at once.

A state ``s`` moves on with word ``w`` to ``base[s] + w`` if ``check`` names
``s`` there.  Words are known by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROOT = 0
_TRIES = 200


@dataclass
class PhraseTrie:
    """``accept[s]`` is the number of the phrase that ends in state ``s``, or -1."""

    words: np.ndarray
    base: np.ndarray
    check: np.ndarray
    accept: np.ndarray
    depth: int

    def count(self, words: np.ndarray, rest: np.ndarray, phrases: int) -> np.ndarray:
        """How often each phrase begins at any place of a text.

        ``rest[i]`` is the number of words from place ``i`` to the end of its piece.
        """
        place = np.searchsorted(self.words, words)
        place[place == len(self.words)] = 0
        known = self.words[place] == words
        at = np.flatnonzero(known)
        state = np.full(len(at), ROOT)
        total = np.zeros(phrases, np.int64)
        for level in range(self.depth):
            on = rest[at] > level
            at, state = at[on], state[on]
            on = known[at + level]
            at, state = at[on], state[on]
            ahead = self.base[state] + place[at + level]
            on = self.check[ahead] == state
            at, state = at[on], ahead[on]
            ends = self.accept[state]
            total += np.bincount(ends[ends >= 0], minlength=phrases)
        return total


def build(phrases: np.ndarray, sizes: np.ndarray) -> PhraseTrie:
    """Build the trie of distinct phrases, one row of word hashes each, of which ``sizes`` count.

    States with many followers are placed first, while the arrays are empty;
    those with a single one then fill gaps.
    """
    depth = int(sizes.max(initial=1))
    used = np.arange(phrases.shape[1]) < sizes[:, None]
    words = np.unique(phrases[used]) if used.any() else np.zeros(1, np.int64)
    ids = np.searchsorted(words, np.where(used, phrases, words[:1]))
    # Nodes level by level, as pairs of a parent and a word; a phrase ends in its last node.
    node = np.zeros(len(phrases), np.int64)
    parents, labels, known = [], [], 1
    for level in range(depth):
        on = np.flatnonzero(sizes > level)
        pairs, own = np.unique(node[on] * len(words) + ids[on, level], return_inverse=True)
        parents.append(pairs // len(words))
        labels.append(pairs % len(words))
        node[on] = known + own
        known += len(pairs)
    parent, label = np.concatenate(parents), np.concatenate(labels)
    room = 3 * known + 2 * len(words)
    taken = np.zeros(room + len(words), bool)
    taken[ROOT] = True
    base = np.zeros(known, np.int64)
    begins = np.flatnonzero(np.diff(parent, prepend=-1))
    counts = np.diff([*begins, len(parent)])
    draw = np.random.default_rng(0)
    for k in np.argsort(-counts, kind="stable")[:int((counts > 1).sum())]:
        own = label[begins[k]:begins[k] + counts[k]]
        for start in draw.integers(1, room, _TRIES):
            if not taken[start + own].any():
                break
        else:
            start = len(taken)
            taken = np.concatenate([taken, np.zeros(len(words), bool)])
        taken[start + own] = True
        base[parent[begins[k]]] = start
    single = begins[counts == 1]
    free = np.flatnonzero(~taken[len(words):])[:len(single)] + len(words)
    if len(free) < len(single):
        free = np.concatenate([free, len(taken) + np.arange(len(single) - len(free))])
    base[parent[single]] = free - label[single]
    # From nodes to states.
    state = np.concatenate([[ROOT], base[parent] + label])
    length = max(int(state.max()), int(base.max())) + len(words) + 1
    out = PhraseTrie(words, np.zeros(length, np.int32), np.full(length, -1, np.int32),
                     np.full(length, -1, np.int32), depth)
    out.base[state] = base
    out.check[state[1:]] = state[parent]
    out.accept[state[node]] = np.arange(len(phrases))
    return out
