"""Removal of repeated bytes against a plain search for every string."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tagreach.llm import byte_dedup, suffix_merge


def plain(rows):
    """Remember every string of 100 bytes and mark those seen before."""
    seen, out = set(), {}
    for doc, text in sorted(set((d, t or "") for d, t in rows)):
        raw = text.encode()
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(raw[i:i + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out[doc] = (len(raw), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
                    hashlib.sha256(kept).hexdigest())
    return sorted((d, *out[d]) for d, _ in rows)


def made_up():
    """Texts with shared passages, a common line, periodic runs, copies and odd characters."""
    draw = random.Random(5)
    letters = "abcdefgh ijklmnop\né日"

    def some(n):
        return "".join(draw.choice(letters) for _ in range(n))

    passages = [some(n) for n in (99, 100, 101, 160, 400, 60)]
    texts = [some(draw.randint(0, 300)) + draw.choice(passages) + some(draw.randint(0, 200))
             for _ in range(120)]
    texts += [None, "", "x" * 99, "x" * 100, "x" * 350, "abcdefghij" * 40, "ab" * 700 + "c" * 2500]
    texts += texts[:10] + [texts[3][1:], some(5000) * 2]
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    return rows + rows[:5]


@pytest.mark.parametrize("common, group", [(200_000, 4 << 20), (20, 3000)])
def test_equals_plain_search(spark, monkeypatch, common, group):
    monkeypatch.setattr(byte_dedup, "COMMON", common)
    monkeypatch.setattr(byte_dedup, "GROUP_BYTES", group)
    rows = made_up()
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows],
                                 "doc_id long, text string, start int, tag string").repartition(5)
    found = byte_dedup.remove_repeated_bytes(spark, docs).drop("spans", "kept")
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert not byte_dedup.remove_repeated_bytes(spark, spark.createDataFrame([], schema)).collect()
    text = "".join(chr(97 + i * i % 23) for i in range(300)) + "end of a made-up text"
    docs = spark.createDataFrame([(None, text), (1, text)], schema)
    assert {r.doc_id: r.n_removed for r in byte_dedup.remove_repeated_bytes(
        spark, docs).collect()}[1] == len(text)


@pytest.mark.parametrize("shard", [5, 60, 1 << 19])
def test_merged_transforms(monkeypatch, shard):
    monkeypatch.setattr(suffix_merge, "SHARD", shard)
    for seed in range(60):
        draw = random.Random(seed)
        texts = [bytes(draw.choice(b"ab\x00\xff"[:draw.choice([1, 2, 4])])
                       for _ in range(draw.randint(1, 60))) for _ in range(draw.randint(1, 12))]
        depth, places, found, at = draw.choice([1, 2, 3, 7]), defaultdict(list), defaultdict(list), 0
        for text in texts:
            for i in range(len(text) - depth + 1):
                places[text[i:i + depth]].append(at + i)
            at += len(text)
        for place, interval in zip(*suffix_merge.repeated(
                np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts]), depth)):
            found[interval].append(int(place))
        assert sorted(map(sorted, found.values())) == sorted(p for p in places.values() if len(p) > 1)
