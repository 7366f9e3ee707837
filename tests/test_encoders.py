"""Encoders: exact hashed counts, and the laws of the seeded baseline vectors."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedlens import jobs
from feedlens.operators.encoders import SLICE_COMPONENTS, HashedBagOfWords, SeededRandom, embed_udf, embedding


def bucket(token: str) -> int:
    return int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16) % 256


def test_hashed_counts_tokens_case_insensitively():
    v = HashedBagOfWords().encode(["Café, café! 42x — 東京", "", None])
    expected = np.zeros(256)
    for tok in ["café", "café", "42x", "東京"]:
        expected[bucket(tok)] += 1
    assert np.array_equal(v[0], expected)
    assert not v[1].any() and not v[2].any()


def test_hashed_encoder_in_spark_matches_python(spark):
    texts = ["Telehealth video, telehealth!", "a:b", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(embedding("t", HashedBagOfWords())).collect()]
    expected = HashedBagOfWords().encode(texts)
    for g, e in zip(got, expected):
        assert np.array_equal(np.asarray(g), e)


def test_baseline_vectors_are_seeded_functions_of_text():
    enc = SeededRandom()
    a = enc.encode(["x", "y", "x"])
    assert a.shape == (3, 1352) and np.isfinite(a).all() and np.abs(a).max() <= 1
    assert np.array_equal(a[0], a[2]) and not np.array_equal(a[0], a[1])
    assert not np.array_equal(SeededRandom(seed=1).encode(["x"])[0], a[0])
    assert np.array_equal(enc.encode(["y", "x"])[1], a[0])


def test_embed_jobs_cover_topics_and_variants(spark, sf0001):
    hashed = jobs.embed_texts_hashed(spark, sf0001)
    kinds = {r.kind: r.n for r in hashed.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    n_topics = spark.read.parquet(f"{sf0001}/taxonomy_topics.parquet").count()
    n_entries = jobs.read_entries_job(spark, sf0001).count()
    assert kinds == {"topic": n_topics, "entry": 3 * n_entries}
    assert hashed.select(F.min(F.size("vector")), F.max(F.size("vector"))).first() == (256, 256)
    base = jobs.embed_baseline(spark, sf0001)
    assert base.filter(F.col("dims") != 1352).count() == 0
    assert base.select(F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))).first()[0] <= 1.0


def test_flat_text_matches_wide_results(spark, sf0001):
    wide = {r.entry_id: r for r in jobs.classify_entries_hashed(spark, sf0001).collect()}
    for r in jobs.classify_entries_flat_text(spark, sf0001).collect():
        w = wide[r.entry_id]
        expected = ", ".join(w.related_topic_with_title)
        for ch in "{}[]\"'":
            expected = expected.replace(ch, "")
        assert r.related_topic_with_title == expected
        scores = [float(x) for x in r.prediction_score_title_content.split(", ")] if r.prediction_score_title_content else []
        assert scores == pytest.approx(w.prediction_score_title_content, rel=0, abs=0)


def test_vectors_return_in_slices():
    encoder = SeededRandom()
    texts = pd.Series([f"text {i}" for i in range(1000)])
    slices = list(embed_udf(encoder).func(iter([texts])))
    assert max(map(len, slices)) * encoder.dim <= SLICE_COMPONENTS
    assert np.array_equal(np.stack([v for part in slices for v in part]), encoder.encode(texts.tolist()))


@pytest.mark.parametrize("job", [jobs.embed_texts_hashed, jobs.classify_entries_long])
def test_no_task_cleans_and_encodes(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    steps = [re.search(r"clean_html\(|embed\(|score\(|Repartition ", line) for line in plan if "EvalPython" in line or "Repartition " in line]
    steps = [step.group() for step in steps if step]
    cleaning = steps.index("clean_html(")
    assert steps[cleaning - 1] == "Repartition " and steps[cleaning - 2] in ("embed(", "score(")
