"""Tokens of two vocabularies against a plain alignment of whole texts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tagreach.llm import cross_tokens
from tagreach.llm.token_links import Aligner

A_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def brute_force(rows):
    """Encode every text in one call and compare all tokens of each document."""
    known = Aligner(A_PATH, B_PATH)
    whole = Tokenizer.from_file(A_PATH)
    whole.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=B_PATH)
    held, found = Counter(), []
    for doc, text in rows:
        a = whole.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        if not text or b"".join(known.b_text[i] for i in b) != (" " + text).encode():
            found.append((doc, [], [], [], []))
            continue
        ae, be = np.cumsum(known.a_bytes[a]), np.cumsum(known.b_bytes[b])
        links = [(x, y) for x, i, p in zip(a, ae, known.a_bytes[a])
                 for y, j, q in zip(b, be, known.b_bytes[b]) if max(i - p, j - q) < min(i, j)]
        groups, last = [], 0
        for cut in sorted(set(ae) & set(be)):
            groups.append("|".join(",".join(str(t) for t, e in zip(ids, ends) if last < e <= cut)
                                   for ids, ends in ((a, ae), (b, be))))
            last = cut
        held.update(set(links))
        found.append((doc, a, b, links, groups))
    highest = {}
    for (a, _), n in held.items():
        highest[a] = max(n, highest.get(a, 0))
    return sorted((doc, len(a), len(b), len(groups), len(links),
                   sum(held[x] == highest[x[0]] for x in links), sum(held[x] for x in links),
                   hashlib.sha256(";".join(groups).encode()).hexdigest() if links else "")
                  for doc, a, b, links, groups in found)


# Made-up texts: odd white space, special tokens as text, and characters that a side changes.
TEXTS = ["the weather in Lisbon is mild", "the weather", None, "", " ", "a  b\n\n c\td ",
         "<|endoftext|> and <s> are text", "x▁y", "naïve café 日本語 🙂🙂", "don't, won't; can't!",
         "the weather in Lisbon is mild", "a\x00b", "\r\n", "é" * 300]


@pytest.mark.parametrize("fan_in", [512, 2])
def test_equals_brute_force(spark, monkeypatch, fan_in):
    monkeypatch.setattr(cross_tokens, "FAN_IN", fan_in)
    rows = [(i // 2, t) for i, t in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows],
                                 "doc_id long, text string, run int, pairs string").repartition(5)
    found = cross_tokens.token_alignment(spark, docs, A_PATH, B_PATH).collect()
    assert sorted(map(tuple, found)) == brute_force(rows)


def test_long_text_and_empty_table(spark):
    text = "some words that come again and again, " * 30_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = cross_tokens.token_alignment(spark, docs, A_PATH, B_PATH).first()
    assert row.n_links >= row.n_groups > 200_000 and row.n_best == row.n_links == row.count_sum
    assert not cross_tokens.token_alignment(spark, docs.where("doc_id = 2"), A_PATH, B_PATH).collect()
