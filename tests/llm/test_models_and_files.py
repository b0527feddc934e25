"""Packing, token files, leaked passages and toxicity."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagreach.llm import toxicity
from tagreach.llm.decontaminate import common_words, leaked_passages
from tagreach.llm.id_files import (IDS, canonical_codes, code_lengths, decode_block, decoding_table,
                                   encode_block, read_ids, write_ids)
from tagreach.llm.packing import numbered, piece_lengths, pieces
from tagreach.llm.tokens import TokenEncoder, vocabulary_path
from tagreach.llm.toxicity import fit, with_scores

TEXTS = [(3, "Some words, and more."), (1, None), (2, ""), (5, "word " * 3000), (4, "  odd \n\n ")]


def _docs(spark, rows=TEXTS):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(2)


def _ids(text):
    return np.frombuffer(TokenEncoder(vocabulary_path()).encode(text), "<u4").tolist() + [0]


def test_pieces_are_powers_of_two_and_give_the_document_back(spark):
    assert piece_lengths(2053) == [1024, 1024, 4, 1]
    rows = pieces(_docs(spark), vocabulary_path()).collect()
    for doc, text in TEXTS:
        own = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc)
        assert np.frombuffer(b"".join(i for _, i in own), "<u4").tolist() == _ids(text)
    assert all(r.length & (r.length - 1) == 0 and r.length <= 1024 for r in rows)
    ids = numbered(spark, pieces(_docs(spark), vocabulary_path()).drop("ids")).orderBy("sequence_id")
    assert [r.sequence_id for r in ids.collect()] == list(range(len(rows)))


@pytest.mark.parametrize("count", [1, 2, 255, 256, 257, 3000])
def test_codes_are_complete_and_decode(count):
    ids = np.minimum(np.random.default_rng(count).zipf(1.2, count), IDS - 1)
    lengths = code_lengths(np.bincount(ids, minlength=IDS), 14)
    assert lengths.max() <= 14 and sum(2.0 ** -int(n) for n in lengths[lengths > 0]) <= 1
    marks, words = encode_block(ids, lengths, canonical_codes(lengths))
    assert decode_block(count, marks, words, *decoding_table(lengths)).tolist() == ids.tolist()


def test_files_give_every_document_back(spark, tmp_path):
    write_ids(spark, _docs(spark), vocabulary_path(), f"{tmp_path}/ids")
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in
           read_ids(spark, f"{tmp_path}/ids").collect()}
    assert got == {doc: _ids(text) for doc, text in TEXTS}


def _sentence(rnd, words=40):
    return ["".join(rnd.choices("abcdefghijkl", k=6)) for _ in range(words)]


def test_reworded_items_are_found_and_others_are_not(spark):
    rnd = random.Random(4)
    items = [_sentence(rnd) for _ in range(12)]
    reworded = ["other" if i % 7 == 0 else w for i, w in enumerate(items[3])]
    docs = [(i, " ".join(_sentence(rnd, 200))) for i in range(30)]
    docs += [(50, " ".join(_sentence(rnd, 77) + items[5] + _sentence(rnd, 90))),
             (51, " ".join(_sentence(rnd, 130) + reworded)), (52, None), (53, ""),
             (54, " ".join(_sentence(rnd, 60) + items[7][:30] + _sentence(rnd, 60)))]
    rows = leaked_passages(spark, _docs(spark, docs), spark.createDataFrame(
        [(i, " ".join(w)) for i, w in enumerate(items)] + [(99, None)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in rows.collect()) == [
        (50, 5), (51, 3), (54, 7)]


def test_an_item_that_a_third_of_the_documents_hold_is_found_in_all(spark):
    rnd = random.Random(6)
    items = [_sentence(rnd) for _ in range(12)]
    docs = [(i, " ".join(_sentence(rnd, 80) + items[5] * (i % 3 == 0) + _sentence(rnd, 50)))
            for i in range(90)]
    rows = leaked_passages(spark, _docs(spark, docs), spark.createDataFrame(
        [(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in rows.collect()) == [(i, 5) for i in range(0, 90, 3)]


def test_common_words_equal_the_table_method():
    rnd = np.random.default_rng(1)
    for _ in range(50):
        a, b = rnd.integers(0, 6, 20), rnd.integers(0, 6, 30)
        table = np.zeros((21, 31), int)
        for i in range(20):
            for j in range(30):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1],
                                                                              table[i + 1, j])
        assert common_words(a, b) == table[-1, -1]


def test_classifier_ranks_held_out_texts(spark):
    """Made-up texts; an invented word marks the toxic ones."""
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        words = _sentence(rnd, 30)
        if i % 2:
            words[rnd.randrange(30)] = rnd.choice(["grumpel", "grumpeln", "zorkig"])
        rows.append((i, " ".join(words), i % 2))
    rows += [(1000, None, None), (1001, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"), F.col("doc_id") < 300)
    scored = with_scores(table, model, "toxic_score").collect()
    tested = [r for r in scored if 300 <= r.doc_id < 400]
    assert np.mean([(r.toxic_score >= 0.5) == bool(r.toxic) for r in tested]) > 0.95
    assert len(scored) == len(rows) and all(0 <= r.toxic_score <= 1 for r in scored)


def test_every_labelled_text_takes_part_in_training(spark, monkeypatch):
    """Made-up texts in several shards; each invented word marks two toxic texts only."""
    monkeypatch.setattr(toxicity, "SHARD", 100)
    rnd = random.Random(9)
    marks = ["".join(rnd.choices("xyzqw", k=9)) for _ in range(150)]
    rows = [(i, " ".join([*_sentence(rnd, 15), *([marks[i // 4]] * (i % 2)), *_sentence(rnd, 15)]), i % 2)
            for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    seen = []
    count = toxicity.summed
    monkeypatch.setattr(toxicity, "summed", lambda *a: seen.append(a[0].count()) or count(*a))
    model = fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert 0.7 * len(rows) < seen[0] < 0.9 * len(rows)  # all but the fifth for the thresholds
    assert model.embedding.shape == (toxicity._BLANK + 1, toxicity.DIMENSIONS)
    assert np.isfinite(model.embedding).all()


def test_training_in_shards_ranks_held_out_texts(spark, monkeypatch):
    """Made-up texts; an invented word marks the toxic ones."""
    monkeypatch.setattr(toxicity, "SHARD", 150)
    rnd = random.Random(11)
    rows = []
    for i in range(800):
        words = _sentence(rnd, 30)
        if i % 2:
            words[rnd.randrange(30)] = rnd.choice(["grumpel", "grumpeln", "zorkig"])
        rows.append((i, " ".join(words), i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"), F.col("doc_id") < 600)
    tested = with_scores(table.where("doc_id >= 600"), model, "toxic_score").collect()
    assert np.mean([(r.toxic_score >= 0.5) == bool(r.toxic) for r in tested]) > 0.95
