"""Tokens of two vocabularies that cover the same bytes.

A byte-level BPE vocabulary (A) and a sentence-piece vocabulary (B) encode the
same bytes: a space and the text.  Byte offsets where tokens of both end cut
the text into groups.  Two tokens are linked if their bytes overlap.

Both vocabularies begin a new token at a single space between two other
characters, so texts are aligned stretch by stretch, and a worker aligns equal
stretches once.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
import tiktoken
from sentencepiece import SentencePieceProcessor

from tagreach.llm.tokens import PIECES, _byte_letters
from tagreach.llm.words import spans

_LONE_SPACE = regex.compile(r"(?<=\S) (?=\S)")
_BYTE = regex.compile(r"<0x([0-9A-F]{2})>")
# Aligned stretches kept by a worker before it starts afresh: about 130 MB.
CACHED = 400_000


def stretches_of(text: str | None) -> list[str]:
    """Cut a text at single spaces between two other characters."""
    if not text:
        return []
    parts = text.split(" ")
    if all(parts) and not any(p[0].isspace() or p[-1].isspace() for p in parts):
        return parts
    return _LONE_SPACE.split(text)


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return (np.fromiter(chain.from_iterable(lists), np.int64),
            np.fromiter(map(len, lists), np.int64, len(lists)))


class Aligner:
    """Aligned stretches, by number.

    ``sizes[n]`` holds the tokens of A and of B, the groups and the links of
    stretch ``n``; ``groups[n]`` spells its groups, each ended by a semicolon;
    its links are ``links[first[n]:first[n + 1]]``, an A id times ``b_size`` plus
    a B id.  A stretch that a vocabulary does not give back byte by byte has
    number -1.
    """

    def __init__(self, a_path: str, b_path: str):
        bytes_of = {letter: byte for byte, letter in _byte_letters().items()}
        with open(a_path, encoding="utf-8") as stored:
            vocabulary = json.load(stored)["model"]["vocab"]
        special = len(vocabulary)
        ranks = {bytes(map(bytes_of.__getitem__, token)): i for token, i in vocabulary.items()
                 if all(letter in bytes_of for letter in token) and i < special}
        self.a = tiktoken.Encoding("stored", pat_str=PIECES.pattern, mergeable_ranks=ranks,
                                   special_tokens={})
        self.a_size = max(ranks.values()) + 1
        self.a_bytes = np.zeros(self.a_size, np.int64)
        self.a_bytes[list(ranks.values())] = list(map(len, ranks))
        self.b = SentencePieceProcessor(model_file=b_path)
        self.b_size = self.b.get_piece_size()
        self.b_text = [self._piece_bytes(self.b.id_to_piece(i)) for i in range(self.b_size)]
        self.b_bytes = np.array(list(map(len, self.b_text)))
        largest = max(self.a_size, self.b_size)
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(largest)]
        self.largest = largest
        self.start_afresh()

    def start_afresh(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 4), np.int64)
        self.links = np.zeros(0, np.int64)
        self.first = np.zeros(1, np.int64)

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = _BYTE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def number(self, parts: list[str]) -> np.ndarray:
        """Numbers of stretches; those not seen before are aligned first."""
        if len(self.numbers) > CACHED:
            self.start_afresh()
        new = list(set(parts).difference(self.numbers))
        if new:
            self._learn(new)
        return np.fromiter(map(self.numbers.__getitem__, parts), np.int64, len(parts))

    def _learn(self, new: list[str]) -> None:
        b_ids = self.b.encode(new, num_threads=1)
        faithful = [b"".join(map(self.b_text.__getitem__, ids)) == b" " + text.encode()
                    for ids, text in zip(b_ids, new)]
        if not all(faithful):
            self.numbers.update((t, -1) for t, ok in zip(new, faithful) if not ok)
            b_ids = [ids for ids, ok in zip(b_ids, faithful) if ok]
            new = [t for t, ok in zip(new, faithful) if ok]
            if not new:
                return
        a, a_count = _flat([self.a.encode_ordinary(" " + text) for text in new])
        b, b_count = _flat(b_ids)
        a_end, b_end = np.cumsum(self.a_bytes[a]), np.cumsum(self.b_bytes[b])
        # The first B token that reaches past the start of each A token, and past its end.
        first = np.searchsorted(b_end, a_end - self.a_bytes[a], side="right")
        last = np.searchsorted(b_end, a_end)
        overlaps = last - first + 1
        links = np.repeat(a, overlaps) * self.b_size + b[spans(first, overlaps)]
        a_cut = b_end[last] == a_end
        b_cut = np.zeros(len(b), bool)
        b_cut[last[a_cut]] = True
        a_group, b_group = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        named = np.concatenate([a + a_cut * self.largest, b + 2 * b_cut * self.largest])
        # Within a group, A's last token is the one that ends it.
        spelled = list(map(self.names.__getitem__, named[order].tolist()))
        ends = np.cumsum(a_count + b_count).tolist()
        known = len(self.groups)
        self.groups += ["".join(spelled[i:j]) for i, j in zip([0, *ends], ends)]
        starts = np.cumsum(a_count) - a_count
        per_stretch = np.add.reduceat(overlaps, starts)
        self.sizes = np.concatenate([self.sizes, np.stack(
            [a_count, b_count, np.add.reduceat(a_cut.astype(np.int64), starts), per_stretch], 1)])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(per_stretch)])
        self.links = np.concatenate([self.links, links])
        self.numbers.update(zip(new, range(known, known + len(new))))


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """The aligned stretches of this worker process, kept from task to task."""
    return Aligner(a_path, b_path)
