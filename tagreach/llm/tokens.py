"""Token ids of whole texts through a stored byte-level BPE vocabulary.

Byte-level BPE first cuts a text into short pieces and merges bytes within
each piece alone.  A single space between two other characters always begins
a new piece, so a text can be cut there and the ids of each distinct stretch
computed once per worker.  The vocabulary's added tokens, such as the end of a
text, are looked for first and have ids of their own.  The result equals
encoding the text in one call.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache

import regex
from tokenizers import Tokenizer

# How byte-level BPE cuts a text before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_LONE_SPACE = regex.compile(r"(?<=\S) (?=\S)")
# Distinct stretches and pieces kept by a worker before it starts afresh: about 200 MB.
CACHED = 600_000


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Irregular(Exception):
    """A stretch that begins or ends with white space: the text needs the slow cut."""


class _Pieces(dict):
    """Ids of single pieces, as little-endian 32-bit numbers."""

    def __init__(self, path: str):
        super().__init__()
        self.merge = Tokenizer.from_file(path).model.tokenize
        self.letters = _byte_letters()

    def __missing__(self, piece: str) -> bytes:
        spelled = piece.encode("utf-8").decode("latin-1").translate(self.letters)
        ids = [t.id for t in self.merge(spelled)]
        self[piece] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed


class _Stretches(dict):
    """Ids of a space and the stretch after it."""

    def __init__(self, pieces: _Pieces):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, stretch: str) -> bytes:
        if not stretch or stretch[0].isspace() or stretch[-1].isspace():
            raise _Irregular
        pieces = self.pieces
        if stretch.isalpha():
            packed = pieces[" " + stretch]
        elif stretch[-1] in ".," and stretch[:-1].isalpha():
            packed = pieces[" " + stretch[:-1]] + pieces[stretch[-1]]
        else:
            packed = b"".join(map(pieces.__getitem__, PIECES.findall(" " + stretch)))
        self[stretch] = packed
        return packed


class TokenEncoder:
    """Encodes texts as little-endian 32-bit ids."""

    def __init__(self, path: str):
        self.pieces = _Pieces(path)
        self.stretches = _Stretches(self.pieces)
        self.added = {t.content: struct.pack("<I", i) for i, t in
                      Tokenizer.from_file(path).get_added_tokens_decoder().items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.cut = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})")

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not any(token in text for token in self.added):
            return self._plain(text)
        return b"".join(self.added[part] if part in self.added else self._plain(part)
                        for part in self.cut.split(text) if part)

    def _plain(self, text: str) -> bytes:
        """Ids of a text without added tokens."""
        if len(self.stretches) > CACHED:
            self.stretches.clear()
            self.pieces.clear()
        first, *rest = text.split(" ")
        try:
            if first and first[-1].isspace():
                raise _Irregular
            return self._head(first) + b"".join(map(self.stretches.__getitem__, rest))
        except _Irregular:
            first, *rest = _LONE_SPACE.split(text)
            return self._head(first) + b"".join(self._head(" " + s) for s in rest)

    def _head(self, stretch: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(stretch)))


@lru_cache(maxsize=1)
def encoder(path: str) -> TokenEncoder:
    """The encoder of this worker process, built once per vocabulary."""
    return TokenEncoder(path)


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
