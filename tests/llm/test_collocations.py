"""Collocations and phrase tries against plain counting."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from tagreach.llm import collocations
from tagreach.llm.phrase_trie import build


def plain(rows, least, covered=80, top=2000):
    """Count every phrase of every piece in a dictionary."""
    held, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            own = re.findall("[^ \t]+", piece)
            words[lang] += len(own)
            for size in range(1, 5):
                held[lang].update(tuple(own[i:i + size]) for i in range(len(own) - size + 1))
    out = []
    for lang, f in held.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {q[i:j] for q, b in found.items() for i in range(len(q))
                  for j in range(i + 2, len(q) + 1) if j - i < len(q)
                  and 100 * b >= covered * f[q[i:j]]}
        scored = []
        for p, a in found.items():
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            if p not in hidden:
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up(seed, count):
    """Texts from few words, so that many phrases repeat."""
    draw = random.Random(seed)
    vocabulary = ["alpha", "Beta", "gamma", "of", "the", "naïve", "x", "日本", "it's", "\x00", "A"]
    glue = [" "] * 12 + ["  ", "\t", ", ", ". ", "\n", "!", " ;", "\r\n", " "]
    return [("".join(draw.choice(vocabulary) + draw.choice(glue)
                     for _ in range(draw.randint(0, 60))), draw.choice(["en", "fr", None, ""]))
            for _ in range(count)]


def test_equals_plain_counting(spark, monkeypatch):
    rows = made_up(1, 400) + [(None, "en"), ("", None)] + [("new york city hall stands", "en")] * 40
    docs = spark.createDataFrame([(t, g, 1, 2) for t, g in rows],
                                 "text string, lang string, n int, hash int").repartition(6)
    for block in (500_000, 60):
        monkeypatch.setattr(collocations, "BLOCK", block)
        for least, top in ((30, 2000), (5, 25)):
            found = collocations.collocations(spark, docs, least, top=top)
            assert sorted(map(tuple, found.collect())) == plain(rows, least, top=top)


def test_no_phrases_and_long_text(spark):
    schema = "text string, lang string"
    assert not collocations.collocations(spark, spark.createDataFrame([], schema)).collect()
    one = spark.createDataFrame([("red green blue " * 200_000, "en")], schema)
    found = {r.phrase: r.a for r in collocations.collocations(spark, one).collect()}
    assert found["red green blue red"] == 199_999


def test_trie_with_common_first_words():
    draw = np.random.default_rng(3)
    phrases = np.unique(draw.integers(1, 60, (4000, 4)) ** 2, axis=0)
    sizes = draw.integers(1, 5, len(phrases))
    phrases[np.arange(4) >= sizes[:, None]] = 0
    phrases, first = np.unique(phrases, axis=0, return_index=True)
    sizes = sizes[first]
    text = draw.integers(1, 70, 3000) ** 2
    rest = 10 - np.arange(3000) % 10
    trie = build(phrases, sizes)
    wanted = [sum(rest[i] >= n and (text[i:i + n] == p[:n]).all() for i in range(3000))
              for p, n in zip(phrases[:300], sizes)]
    assert trie.count(text, rest, len(phrases))[:300].tolist() == wanted


def test_memory_of_a_task_does_not_follow_its_batches():
    rng = np.random.default_rng(3)
    text = " ".join(f"w{n}" for n in rng.integers(0, 1000, 20_000))
    batch = pa.RecordBatch.from_pydict({"text": [text] * 160, "lang": ["en"] * 160})
    every = np.full((1 << collocations.BITS) // 8, 255, np.uint8)
    tracemalloc.start()
    try:
        for _ in collocations._longer_counts([every, every])(iter([batch])):
            pass
        assert tracemalloc.get_traced_memory()[1] < 200 << 20
    finally:
        tracemalloc.stop()
