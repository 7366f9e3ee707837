"""Staging validation, parsing and the derived long, latest and exported forms."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from feedlens.operators import staging as stg
from feedlens.sources.schemas import GENERAL_STAGING, SCORED_STAGING

D1, D2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)


def scored_row(run, entry, title="T", content="x", t=("a",), ts=(0.5,), c=("b",), cs=(0.4,), tc=("a",), tcs=(0.3,),
               model="M", day=D1, enc=json.dumps):
    return (run, entry, title, model, content, f"{title}.{content}",
            enc(list(t)), enc(list(ts)), enc(list(c)), enc(list(cs)), enc(list(tc)), enc(list(tcs)), day)


def test_validation_reasons_in_order(spark):
    # Staged rows made up for the test, several deliberately cut short or malformed.
    rows = [
        scored_row(1, 1),
        scored_row(1, 1),  # an exact repeat counts once
        scored_row(1, 2, title=None),
        scored_row(1, 3)[:6] + (None,) + scored_row(1, 3)[7:],
        scored_row(1, 4)[:6] + ("Stress, Hydration",) + scored_row(1, 4)[7:],
        scored_row(1, 5)[:6] + ('["a", "b',) + scored_row(1, 5)[7:],
        scored_row(1, 6)[:7] + ('[0.5, null]',) + scored_row(1, 6)[8:],
        scored_row(1, 7, t=("a", "b"), ts=(0.5,)),
        scored_row(1, 8, content="", c=("", ""), cs=("", ""), tc=("", ""), tcs=("", "")),
        scored_row(1, 9, content="y", c=("", ""), cs=("", "")),
        scored_row(1, 10)[:6] + ('["a", 1]',) + scored_row(1, 10)[7:],
    ]
    df = spark.createDataFrame(rows, SCORED_STAGING)
    got = {r.entry_id: r.reason for r in stg.quarantine(stg.validate_scored(df)).collect()}
    assert got == {2: "null_title", 3: "null_result", 4: "not_json", 5: "not_json", 6: "bad_element",
                   7: "length_mismatch", 9: "bad_element", 10: "bad_element"}
    valid = {r.entry_id: r for r in stg.valid_scored(df).collect()}
    assert set(valid) == {1, 8}
    assert valid[8].related_topic_with_content == [] and valid[8].prediction_score_title_content == []
    assert valid[1].prediction_score_title == [0.5]


def test_general_validation(spark):
    # Made-up staged titles and replies, some deliberately not JSON.
    rows = [(1, 1, "T", "OpenAI", '["AI", "Data"]', D1), (1, 2, "T", "OpenAI", "AI, Data,", D1),
            (1, 3, None, "OpenAI", "[]", D1), (1, 4, "U", "OpenAI", None, D1), (1, 5, "V", "OpenAI", '["a", 2]', D1),
            (1, 6, "W", "OpenAI", "[]", D1)]
    df = spark.createDataFrame(rows, GENERAL_STAGING)
    got = {r.entry_id: r.reason for r in stg.quarantine(stg.validate_general(df)).collect()}
    assert got == {2: "not_json", 3: "null_title", 4: "null_result", 5: "bad_element"}
    assert {r.entry_id for r in stg.valid_general(df).collect()} == {1, 6}


def test_unpivot_keeps_every_row(spark):
    rows = [scored_row(1, 1), scored_row(1, 1), scored_row(1, 2)[:6] + (None,) + scored_row(1, 2)[7:]]
    out = stg.unpivot_scored(spark.createDataFrame(rows, SCORED_STAGING))
    assert out.count() == 9
    assert out.filter(F.col("classification").isNull()).count() == 1


def test_explode_and_latest(spark):
    rows = [scored_row(1, 1, t=("a", "b"), ts=(0.9, 0.8)), scored_row(2, 1, t=("c",), ts=(0.7,), day=D2)]
    valid = stg.valid_scored(spark.createDataFrame(rows, SCORED_STAGING))
    long = stg.explode_scored(valid).filter("run_id = 1 and content_type = 'feed_title'").orderBy("rank").collect()
    assert [(r["rank"], r["label"], r["score"]) for r in long] == [(1, "a", 0.9), (2, "b", 0.8)]
    latest = stg.latest_results(valid).collect()
    assert len(latest) == 1 and latest[0].run_id == 2


def test_label_changes_between_runs(spark):
    rows = [scored_row(1, 1, t=("a", "b")  , ts=(0.9, 0.8)), scored_row(2, 1, t=("b", "c"), ts=(0.9, 0.8), day=D2),
            scored_row(3, 1, t=("b", "c"), ts=(0.9, 0.8), day=D2)]
    valid = stg.valid_scored(spark.createDataFrame(rows, SCORED_STAGING))
    got = {r.run_id: r for r in stg.label_changes(valid).filter("content_type = 'feed_title'").collect()}
    assert got[2].previous_run_id == 1 and got[2].added == ["c"] and got[2].removed == ["a"]
    assert got[3].previous_run_id == 2 and got[3].added == [] and got[3].removed == []


def test_model_agreement(spark):
    rows = [scored_row(1, 1, t=("a", "b"), ts=(0.9, 0.8), model="M1"),
            scored_row(2, 1, t=("b", "c"), ts=(0.9, 0.8), model="M2"),
            scored_row(3, 1, t=(), ts=(), c=(), cs=(), tc=(), tcs=(), model="M3")]
    latest = stg.latest_results(stg.valid_scored(spark.createDataFrame(rows, SCORED_STAGING)))
    got = {(r.model_a, r.model_b, r.content_type): r for r in stg.model_pairs(latest).collect()}
    assert len(got) == 9
    r = got[("M1", "M2", "feed_title")]
    assert (r.n_common, r.n_union, r.jaccard) == (1, 3, 1 / 3)
    assert got[("M1", "M3", "feed_title")].jaccard == 0.0


def test_exports(spark):
    rows = [scored_row(1, 1, t=("Women's health", "AI [ML]"), ts=(0.5, 1e-05))]
    valid = stg.valid_scored(spark.createDataFrame(rows, SCORED_STAGING))
    js = stg.export_json(valid).first()
    assert json.loads(js.related_topic_with_title) == ["Women's health", "AI [ML]"]
    assert json.loads(js.prediction_score_title) == [0.5, 1e-05]
    flat = stg.export_flat_text(valid).first()
    assert flat.related_topic_with_title == "Womens health, AI ML"
    assert [float(x) for x in flat.prediction_score_title.split(", ")] == [0.5, 1e-05]


def test_text_after_an_array_is_not_json(spark):
    # Made-up corrupted results.
    texts = ['["a"] x', '["a"],"b"', "[]]", "[]}", '["a"],"b":1', '["a"]', ' ["a", "b"] ', "[]"]
    rows = [(1, i, "t", "m", text, None) for i, text in enumerate(texts)]
    staged = spark.createDataFrame(
        rows, "run_id long, entry_id long, feed_title string, model_name string, related_topic_with_title string, created_at date"
    )
    reasons = {r.entry_id: r.reason for r in stg.validate_general(staged).collect()}
    assert [reasons[i] for i in range(8)] == ["not_json"] * 5 + [None] * 3
