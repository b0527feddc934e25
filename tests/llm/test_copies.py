"""Exact copies, near copies and repeated passages, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tagreach.llm import exact_dedup
from tagreach.llm.exact_dedup import exact_duplicates
from tagreach.llm.near_dedup import near_duplicates
from tagreach.llm.unit_dedup import remove_repeats

SCHEMA = "doc_id long, text string, name string, value string, band string"


def _table(spark, texts):
    """Rows with further columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "n", "v", "b") for i, t in texts], SCHEMA).repartition(3)


def _prose(seed: int, words: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choices("abcdefghij", k=rnd.randint(2, 6))) for _ in range(words)]


@pytest.mark.parametrize("bins", [None, 5])
def test_equal_texts_are_found_also_when_names_share_bins(spark, monkeypatch, bins):
    if bins:
        monkeypatch.setattr(exact_dedup, "_bin", lambda v: F.shiftleft(
            F.pmod(F.xxhash64(v), F.lit(bins)), exact_dedup.PLACE_BITS))
    long = " ".join(_prose(1, 60))
    texts = [(5, "a  b"), (3, "a\n b"), (9, None), (8, ""), (7, long), (6, long + "x"), (4, long),
             (2, long[1:]), (1, "a b "), (10, long.replace(" ", "\t\t"))]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256)
           for r in exact_duplicates(spark, _table(spark, texts), block_chars=16).collect()}
    groups = defaultdict(list)
    for i, text in texts:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    assert got == {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
                   for t, ids in groups.items() for i in ids}


def test_near_copies_share_a_class_and_others_do_not(spark):
    base = _prose(2, 400)
    edited = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(20, 380, 30)]
    texts = list(enumerate([" ".join(base), " ".join(base).upper() + "!", *edited], 10))
    other = [(100 + i, " ".join(_prose(50 + i, 200))) for i in range(8)]
    odd = [(200, None), (201, ""), (202, "two words"), (203, "Two words."), (204, "...")]
    rows = near_duplicates(spark, _table(spark, texts + other + odd + [(None, "no id")])).collect()
    group = {r.doc_id: r.group_id for r in rows}
    assert len(rows) == len(texts) + len(other) + len(odd) + 1
    assert {group[i] for i, _ in texts} == {10}
    assert all(group[i] == i for i, _ in other)
    assert group[201] == 200 and group[203] == 202 and group[204] == 204
    assert sum(r.kept for r in rows) == 1 + len(other) + 3 + 1


def test_links_do_not_depend_on_the_size_of_a_group(spark):
    base = _prose(3, 380)
    edited = ["changed" if k in range(20, 380, 45) else w for k, w in enumerate(base)]
    a, b = ({tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in (base, edited))
    assert 0.8 <= len(a & b) / len(a | b) < 0.82
    texts = [(i, " ".join(base)) for i in range(30)] + [(30, " ".join(edited))]
    other = [(100 + i, " ".join(_prose(50 + i, 50))) for i in range(60)]
    rows = near_duplicates(spark, _table(spark, texts + other)).collect()
    assert {r.group_id for r in rows if r.doc_id <= 30} == {0}
    assert all(r.kept for r in rows if r.doc_id >= 100)


def test_passages_stay_in_the_first_document_only(spark):
    passage = " ".join(f"{' '.join(_prose(70 + i, 9))}." for i in range(7))
    own = {i: [" ".join(_prose(90 + i, 30)) + ".", " ".join(_prose(190 + i, 30)) + "."]
           for i in (1, 2, 3)}
    texts = {1: f"{own[1][0]} {passage} {own[1][1]}", 2: f"É {own[2][0]} {passage}\n{own[2][1]}",
             3: " ".join(own[3]), 4: None, 5: ""}
    got = {r.doc_id: r for r in remove_repeats(spark, _table(spark, texts.items())).collect()}
    assert {i: got[i].text for i in (1, 3, 4, 5)} == {i: texts[i] for i in (1, 3, 4, 5)}
    assert got[2].text == f"É {own[2][0]} {own[2][1]}" and got[2].removed_words == 63
    span = got[2].removed[0]
    assert texts[2][span.start:span.start + span.length].strip() == passage


def test_short_repeated_lines_stay_in_the_first_document_only(spark):
    line = "- All rights reserved. See the licence."
    texts = {1: f"one two three\n{line}\n* four five six", 2: f"seven eight nine\n{line}\n* ten ten ten",
             3: f"{line}\nso it said: all rights reserved. And so on\n{line}"}
    got = {r.doc_id: r.text for r in remove_repeats(spark, _table(spark, texts.items())).collect()}
    assert got == {1: texts[1], 2: "seven eight nine\n* ten ten ten",
                   3: "so it said: all rights reserved. And so on\n"}


def test_long_texts_take_time_in_step_with_their_length(spark):
    line = "é" * 40 + " wörter die sich wiederholen"
    own = [" ".join(_prose(300 + i, 8)) for i in range(40_000)]
    long = "\n".join(f"{line}\n{words}" for words in own)
    docs = _table(spark, [(1, line), (2, long), (3, long.replace("\n", "\t ")), (4, long + "x")])
    begun = time.monotonic()
    copies = {r.doc_id: r.keep_id for r in exact_duplicates(spark, docs).collect()}
    assert copies == {1: 1, 2: 2, 3: 2, 4: 4}
    got = remove_repeats(spark, docs.where("doc_id < 3")).where("doc_id = 2").first()
    assert got.text == "\n".join(own) and len(got.removed) == len(own)
    assert all(long[r.start:r.start + r.length] == line + "\n" for r in got.removed[::1000])
    assert time.monotonic() - begun < 120


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, remove_repeats])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark, _table(spark, [(1, "a")]).where("doc_id > 1")).count() == 0
