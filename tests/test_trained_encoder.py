"""Encoders made of trained token vectors, and the jobs that keep their results current."""

from __future__ import annotations

import numpy as np
import pytest

from feedlens import jobs
from feedlens.operators.encoders import MINILM, MissingWeights, embed_texts, token_vectors
from feedlens.sources.schemas import RESULT_COLUMNS

WEIGHTS = "model_name string, token string, vector array<float>"


def test_vector_is_the_sum_of_known_tokens(spark):
    weights = spark.createDataFrame([
        ("small", "cloud", [1.0, 2.0]), ("small", "santé", [0.0, -3.0]), ("small", "read", [10.0, 0.0]),
        ("small", "cloud", [1.0, 2.0]), ("small", None, [9.0, 9.0]), ("small", "gap", None), ("other", "cloud", [7.0]),
    ], WEIGHTS)
    texts = spark.createDataFrame([("Cloud, CLOUD santé!",), ("gap unknown",), ("",), (None,)], "text string")
    plain = [r.vector for r in embed_texts(texts, "text", token_vectors(weights, "small")).collect()]
    assert plain == [[2.0, 1.0], [0.0, 0.0], [0.0, 0.0], [0.0, 0.0]]
    led = token_vectors(weights, "small", "Read: ").encode(["cloud", None])
    assert np.array_equal(led, [[11.0, 2.0], [10.0, 0.0]])
    with pytest.raises(MissingWeights):
        token_vectors(weights, "large")


def test_only_outdated_entries_are_classified_again(spark, sf0001, scratch):
    staging = jobs.read_input(spark, sf0001, "scored_staging")
    found, staged = jobs.stage_stale_entries(spark, sf0001, staging, f"{scratch}/scored_staging")
    rows = {r.entry_id: r for r in found.collect()}
    texts = {r.entry_id: (r.title_text, r.content_text) for r in jobs.html_to_text(spark, sf0001).collect()}
    latest = {}
    for r in jobs.stg.valid_scored(staging).filter(f"model_name = '{MINILM.name}'").collect():
        latest[r.entry_id] = max(latest.get(r.entry_id, ()), (r.created_at, r.run_id, r.feed_title, r.feed_content))
    expected = {
        entry: "changed" if entry in latest else "new"
        for entry, text in texts.items() if entry not in latest or latest[entry][2:] != text
    }
    assert {entry: r.reason for entry, r in rows.items()} == expected
    classified = {r.entry_id: r for r in jobs.classify_entries_minilm(spark, sf0001).collect()}
    assert all(rows[e][c] == classified[e][c] for e in rows for c in RESULT_COLUMNS)
    again, _ = jobs.stage_stale_entries(spark, sf0001, staging.unionByName(staged), f"{scratch}/again")
    assert again.isEmpty()


def test_retired_topics_impact_equals_two_classifications(spark, sf0001):
    topics = jobs.read_topics(spark, sf0001)
    entries = jobs.clean_entries(jobs.read_entries(spark, sf0001))
    before, after = (
        {r.entry_id: r for r in jobs.cls.classify(entries, t).collect()}
        for t in (topics, topics.filter("status is null or status <> 'retired'"))
    )
    expected = {}
    for variant, _, column, _ in jobs.VARIANT_COLUMNS:
        for entry in before:
            old, new = set(before[entry][column]), set(after[entry][column])
            if old != new:
                expected[entry, variant] = (sorted(old - new), sorted(new - old))
    found = {(r.entry_id, r.content_type): (r.lost, r.gained) for r in jobs.retired_topics_impact(spark, sf0001).collect()}
    assert found == expected and found
