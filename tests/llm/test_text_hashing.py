"""Word hashes and token ids of whole texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tagreach.llm.tokens import TokenEncoder, vocabulary_path
from tagreach.llm.words import shingles, small_batches, split_words


def test_words_do_not_depend_on_case_place_or_neighbours():
    words = split_words(pa.array(["The cat.", "", None, "cat, the", "averyverylongword x",
                                  "x averyverylongword"]))
    assert np.diff(words.first).tolist() == [2, 0, 0, 2, 2, 2]
    a, b, c, d, e, f, g, h = words.hashes.tolist()
    assert (a, b) == (d, c) and (e, f) == (h, g) and len({a, b, e, f}) == 4


def test_short_texts_have_one_shingle_of_all_words():
    found, text = shingles(split_words(pa.array(["a b", "a b c d e f", "", "a"])), 5)
    assert text.tolist() == [0, 1, 1, 3] and len(set(found.tolist())) == 4


def test_batches_are_cut_by_size_and_keep_all_rows():
    batch = pa.RecordBatch.from_pydict({"text": ["x" * 10, None, "y" * 100, "", "z"]})
    cut = list(small_batches([batch], "text", 50))
    assert len(cut) > 1 and sum((b.column(0).to_pylist() for b in cut), []) == \
        batch.column(0).to_pylist()


@pytest.fixture(scope="module")
def encoders():
    return Tokenizer.from_file(vocabulary_path()), TokenEncoder(vocabulary_path())


def test_ids_equal_those_of_the_whole_text(encoders):
    """Random texts of odd white space, marks and letters, made up for the test."""
    whole, ours = encoders
    parts = [" ", "  ", "\n", "\t", "a", "Bc", "'s", "'", "é", "7", "²", "一", ".", "!?", "\x1c",
             "\xa0", "<|endoftext|>", "😀", "don't"]
    rnd = random.Random(3)
    texts = ["", *("".join(rnd.choices(parts, k=rnd.randint(1, 12))) for _ in range(3000))]
    for text in texts:
        want = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == want, repr(text)
