"""Text cleaning, labels, replies and flat text on small hand-made values."""

from __future__ import annotations

import random
import re
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedlens.functions.results import (
    flatten_reply,
    labels_to_flat_text,
    parse_reply,
    scores_to_flat_text,
    topic_label,
)
from feedlens.functions.text import clean_html, clean_html_value, normalize_status, strip_ws
from feedlens.operators.entries import text_variants


@pytest.mark.parametrize(
    "raw, text",
    [
        ("<b>A &amp; B</b>", "A & B"),
        ("<p>x</p><p>y</p>", "xy"),
        ("<p> </p>", ""),
        (None, ""),
        ("\n\t Title  \n", "Title"),
        ("a &nbsp;b", "a  b"),
        ("&#233;t&#xE9; &unknown; & x", "été &unknown; & x"),
        ("<script>var x = '<b>';</script>kept<style>p{}</style>", "kept"),
        ("a<!-- hidden <b> -->b", "ab"),
        ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
        ("&lt;b&gt;bold&lt;/b&gt;", "<b>bold</b>"),
        ("plain text", "plain text"),
    ],
)
def test_clean_html_value(raw, text):
    assert clean_html_value(raw) == text


def test_clean_html_column_matches_value(spark):
    values = ["<i>x</i> ", None, "&copy; 2026", ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(clean_html("v")).collect()]
    assert got == [clean_html_value(v) for v in values]


def test_a_batch_is_cleaned_as_it_lies_in_arrow():
    values = ["<b>x</b> &amp; y", None, "plain \u6771\u4eac"] * 400
    cleaned = clean_html.func(pa.array(values))
    assert cleaned.to_pylist() == [clean_html_value(v) for v in values]
    assert clean_html.func(pa.array([], pa.string())).to_pylist() == []


def test_text_variants(spark):
    rows = [(1, "A & B", "xy"), (2, "T", ""), (3, "", "x")]
    df = spark.createDataFrame(rows, "entry_id bigint, title_text string, content_text string")
    got = {(r.entry_id, r.content_type): r for r in text_variants(df).collect()}
    assert got[(1, "feed_title_and_content")].embedded_text == "A & Bxy"
    assert got[(1, "feed_title_and_content")].stored_text == "A & B.xy"
    assert got[(2, "feed_title_and_content")].stored_text == "T."
    assert not got[(2, "feed_content")].scored and not got[(2, "feed_title_and_content")].scored
    assert got[(3, "feed_title")].scored and got[(3, "feed_title")].embedded_text == ""
    assert got[(3, "feed_title_and_content")].stored_text == ".x"


@pytest.mark.parametrize("topic, label", [("a:b:c", "b"), ("a: b", " b"), ("a:", ""), ("b", "b"), ("Billing", "Billing")])
def test_topic_label(spark, topic, label):
    assert spark.createDataFrame([(topic,)], "t string").select(topic_label("t")).first()[0] == label


@pytest.mark.parametrize(
    "reply, topics",
    [
        ("\n\nAI, Health ,,Policy", ["AI", "Health", "Policy"]),
        (":AI:, b", ["AI", "b"]),
        ("\n: AI", [": AI"]),
        ("AI, AI", ["AI", "AI"]),
        (" , ,", []),
        ("Topics: Cloud ,AI,", ["Topics: Cloud", "AI"]),
        ("a ,\tb\n", ["a", "b"]),
    ],
)
def test_parse_reply(spark, reply, topics):
    assert spark.createDataFrame([(reply,)], "t string").select(parse_reply("t")).first()[0] == topics


@pytest.mark.parametrize("reply, flat", [("\nAI, Health", "AI, Health,"), ("a,", "a,,"), ("", ","), ("a\r\nb", "a\rb,")])
def test_flatten_reply(spark, reply, flat):
    assert spark.createDataFrame([(reply,)], "t string").select(flatten_reply("t")).first()[0] == flat


def test_flat_text_deletes_brackets_and_quotes(spark):
    df = spark.createDataFrame([(["Women's health", "AI [ML]", ' Security'], [0.5, 1e-05, 0.25])],
                               "l array<string>, s array<double>")
    row = df.select(labels_to_flat_text("l"), scores_to_flat_text("s")).first()
    assert row[0] == "Womens health, AI ML,  Security"
    assert [float(x) for x in row[1].split(", ")] == [0.5, 1e-05, 0.25]


def test_strip_and_status(spark):
    df = spark.createDataFrame([("\t SUCCEEDED \n",), ("Succeeded",), (None,), (" x　",)], "s string")
    assert [r[0] for r in df.select(normalize_status("s")).collect()] == ["succeeded", "succeeded", None, "x"]
    assert df.select(strip_ws(F.lit("  a b  "))).first()[0] == "a b"


def test_cleaning_time_grows_with_the_text_only():
    for unclosed in ("<script ", "<script>", "<style>", "<!-- ", "<a ", "</script> <style>"):
        started = time.perf_counter()
        clean_html_value(unclosed * (1_000_000 // len(unclosed)))
        assert time.perf_counter() - started < 1, unclosed


def test_markup_is_found_as_by_one_pattern():
    pattern = re.compile(r"<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->|<[A-Za-z/!][^>]*>", re.IGNORECASE | re.DOTALL)
    pieces = ["<script>", "</script>", "</script >", "<style", "</style>", "<!--", "-->", "<!-->", "<a href='x'>", "<", ">", "text",
              "</p>", "<SCRIPT src>", "<scripts>", "<1", "<!", "<b", " \n", "</scripty>", "--"]
    r = random.Random(0)
    for _ in range(20_000):
        value = "".join(r.choice(pieces) for _ in range(r.randint(0, 12)))
        assert clean_html_value(value) == pattern.sub("", value).strip()
