"""Near duplicates where thousands share a passage, and recall against brute force."""

import random

import corpus_pipeline
from tagreach.llm import near_dedup


def _made_up_text(draw, words):
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(words))


def _shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_common_passage_needs_few_comparisons(spark, monkeypatch):
    draw = random.Random(1)
    passage = _made_up_text(draw, 60)
    texts = [f"{passage} {_made_up_text(draw, 60)}" for _ in range(1500)]
    for i in range(0, 300, 3):  # near copies: the last words differ
        texts.append(texts[i].rsplit(" ", 4)[0] + " " + _made_up_text(draw, 4))
    compared = []
    compare = near_dedup._compare

    def counting(pairs, *rest):
        compared.append(pairs.count())
        return compare(pairs, *rest)

    monkeypatch.setattr(near_dedup, "_compare", counting)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    group = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(spark, docs).collect()}
    want = {i: i for i in range(1500)} | {1500 + k: 3 * k for k in range(100)}
    assert sum(group[i] == g for i, g in want.items()) >= 0.99 * len(want)
    assert sum(compared) < 40 * len(texts)


def test_recall_against_brute_force(spark):
    draw = random.Random(2)
    texts = []
    for _ in range(60):  # versions drift apart, one changed word after another
        words = _made_up_text(draw, draw.randint(40, 150)).split()
        for _ in range(5):
            texts.append(" ".join(words))
            words[draw.randrange(len(words))] = _made_up_text(draw, 1)
    sets = [_shingles(t) for t in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i)
             if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    group = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(spark, docs).collect()}
    assert len(pairs) > 200
    assert sum(group[i] == group[j] for i, j in pairs) >= 0.98 * len(pairs)


def test_near_copies_in_a_large_bucket_are_linked_whatever_bands_they_share(spark):
    """Documents that all share one band, while near copies among them share no other."""
    draw = random.Random(3)
    texts = {}
    for i in range(0, 120, 2):
        words = _made_up_text(draw, 100).split()
        texts[i] = " ".join(words)
        texts[i + 1] = " ".join(words[:-3]) + " " + _made_up_text(draw, 3)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    buckets = spark.createDataFrame([(7, i) for i in texts], "band long, doc_id long")
    stage = near_dedup.Stage(spark, "test-large-bucket")
    counts = near_dedup.document_counts(docs)
    share = spark.sparkContext.broadcast
    roots = near_dedup._roots(buckets, docs, 0.8, share(near_dedup.inverse_frequencies(counts)),
                              share(near_dedup.frequency_ranks(counts)), stage)
    assert {r.id: r.root for r in roots.collect()} == {i + 1: i for i in range(0, 120, 2)}


def test_pipeline_drops_near_copies_that_share_a_common_passage(spark):
    """Half of every text is common to all; each second one is a near copy of the one before."""
    draw = random.Random(4)
    passage, texts = _made_up_text(draw, 60), []
    for _ in range(60):
        text = f"{passage} {_made_up_text(draw, 60)}"
        texts += [text, text.rsplit(" ", 4)[0] + " " + _made_up_text(draw, 4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()}
    assert kept == set(range(0, 120, 2))


def test_near_copies_that_share_no_band_are_linked(spark):
    """No bucket names any of the documents, and their sketches rule out no match."""
    draw = random.Random(5)
    texts = {}
    for i in range(0, 40, 2):
        words = _made_up_text(draw, draw.randint(30, 900)).split()
        texts[i], texts[i + 1] = " ".join(words), " ".join(words[:-len(words) // 10])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    counts = near_dedup.document_counts(docs)
    share = spark.sparkContext.broadcast
    roots = near_dedup._roots(
        spark.createDataFrame([], "band long, doc_id long"), docs, 0.8,
        share(near_dedup.inverse_frequencies(counts)), share(near_dedup.frequency_ranks(counts)),
        near_dedup.Stage(spark, "test-no-bands"))
    assert {r.id: r.root for r in roots.collect()} == {i + 1: i for i in range(0, 40, 2)}
