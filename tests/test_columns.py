"""Column expressions: tokens, numbers, cleaning, score text and UTC days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tagreach.functions import (clean_line, double_text, finite_number, key_part, line_tokens,
                                utc_day)


def test_line_tokens_follow_the_word_count_rules(spark):
    cases = {
        "": [""],                      # an empty line is one empty token
        "   ": [],                     # a blank line gives none
        "a b": ["a", "b"],
        " a": ["", "a"],               # leading space keeps an empty token
        "a  b": ["a", "", "b"],        # so does a repeated one
        "a b  ": ["a", "b"],           # trailing spaces are dropped
        "A, b! ünï 中文": ["A,", "b!", "ünï", "中文"],
        "a\tb\r\nc": ["abc"],          # tabs, CR and LF are deleted first
        "\t": [""],
    }
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    got = {r["value"]: r["t"] for r in df.select("value", line_tokens("value").alias("t")).collect()}
    assert got == cases


def test_finite_number_accepts_only_plain_finite_numbers(spark):
    cases = {"12": 12.0, " 7 ": 7.0, "7.0": 7.0, "-3.5": -3.5, ".5": 0.5, "1e3": 1000.0,
             "x": None, "": None, "NaN": None, "Infinity": None, "-Infinity": None,
             "5d": None, "1e400": None, "1,5": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", finite_number("t").alias("v")).collect()}
    assert got == cases


def test_clean_line_is_idempotent(spark):
    df = spark.createDataFrame([("a\tb\nc\rd  e",), ("",), (None,)], "v string")
    once = df.select(clean_line("v").alias("v"))
    twice = once.select(clean_line("v").alias("v"))
    assert once.collect() == twice.collect()
    assert once.collect()[0]["v"] == "abcd  e"


def test_double_text_round_trips_without_small_exponents(spark):
    values = [0.0, 12.0, -3.25, 0.1 + 0.2, 1e-4, 1.2345e-5, 999999.5, 1e7, 123456789.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", double_text("x").alias("t")).collect()
    for r in rows:
        assert float(r["t"]) == r["x"]
        if abs(r["x"]) < 1e7:
            assert "E" not in r["t"]
    texts = {r["x"]: r["t"] for r in rows}
    assert texts[12.0] == "12.0" and texts[1e-4] == "0.0001" and texts[1e7] == "1.0E7"


def test_key_part_and_utc_day(spark):
    df = spark.createDataFrame([("u1+tag+x",), ("u1",), ("u1+",)], "k string")
    got = [(r[0], r[1]) for r in df.select(key_part("k", 0), key_part("k", 1)).collect()]
    assert got == [("u1", "tag"), ("u1", None), ("u1", "")]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = spark.createDataFrame([(1772496000_000000 - 1,)], "us long").select(
            F.timestamp_micros("us").alias("ts"))
        assert ts.select(utc_day("ts")).collect()[0][0] == dt.date(2026, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
