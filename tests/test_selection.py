"""Band selection on hand-built vectors: range share, strictness, label merge, ties."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.operators import similarity
from feedlens.operators.similarity import (
    RESULT_TEXTS,
    SLICE_SCORES,
    pair_scores,
    topic_matrix,
    variant_bands,
    variant_label_counts,
    vector_bands,
)
from feedlens.plans.classify import HASHED

TOPICS = [
    (1, "Telehealth", [1.0, 0.0]),
    (2, "Telehealth", [24.0, 7.0]),
    (3, "Billing", [12.0, 5.0]),
    (4, " Security", [3.0, 4.0]),
    (5, "", [0.0, 1.0]),
]
TOPIC_SCHEMA = "topic_id bigint, label string, vector array<float>"


def select(spark, text, percent=10, topic_ids=None):
    rows = [t for t in TOPICS if topic_ids is None or t[0] in topic_ids]
    matrix = topic_matrix(spark, spark.createDataFrame(rows, TOPIC_SCHEMA))
    return [(m["label"], round(m["score"], 12), m["topic_id"]) for m in matches(spark, matrix, text, percent)]


def matches(spark, matrix, text, percent=10):
    texts = spark.createDataFrame([(1, text)], "id int, vec array<float>")
    return texts.select(vector_bands(matrix, "vec", percent).alias("b")).select(matrix.matches("b").alias("m")).first()["m"]


def test_best_score_per_label(spark):
    assert select(spark, [1.0, 0.0]) == [("Telehealth", 1.0, 1), ("Billing", round(12 / 13, 12), 3)]


def test_empty_label_is_valid(spark):
    assert select(spark, [0.0, 1.0]) == [("", 1.0, 5)]


def test_no_absolute_floor(spark):
    assert select(spark, [-1.0, 0.0]) == [("", 0.0, 5)]


def test_whole_range_excludes_minimum(spark):
    labels = [m[0] for m in select(spark, [1.0, 0.0], percent=100)]
    assert labels == ["Telehealth", "Billing", " Security"]


def test_band_follows_the_range(spark):
    assert select(spark, [1.0, 0.0], topic_ids={1, 2, 3}) == [("Telehealth", 1.0, 1)]


def test_strict_comparison(spark):
    assert select(spark, [1.0, 0.0], percent=0) == []


def test_zero_range_selects_nothing(spark):
    assert select(spark, [1.0, 0.0], topic_ids={1}) == []


def test_zero_vector_selects_nothing(spark):
    assert select(spark, [0.0, 0.0]) == []


def test_ties_break_by_topic_id(spark):
    rows = [(7, "b", [1.0, 0.0]), (3, "a", [1.0, 0.0]), (9, "c", [0.0, 1.0])]
    matrix = topic_matrix(spark, spark.createDataFrame(rows, TOPIC_SCHEMA))
    assert [(m["label"], m["topic_id"]) for m in matches(spark, matrix, [1.0, 0.0])] == [("a", 3), ("b", 7)]


def test_null_and_unequal_vectors_score_null(spark):
    rows = [(1, 1, [1.0, 0.0]), (2, 2, [1.0, 0.0, 0.0]), (3, 3, None)]
    matrix = topic_matrix(spark, spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<float>"),
                          "vec_id", "label", "embedding")
    texts = spark.createDataFrame([(1, [2.0, 0.0]), (2, None), (3, [])], "id int, vec array<float>")
    got = {1: [], 2: [], 3: []}
    for r in sorted(pair_scores(texts, matrix, "id", "vec", 10).collect(), key=lambda r: r.topic_id):
        got[r.text_id].append(r.score)
    assert got[1] == [1.0, None, None]
    assert got[2] == [None, None, None]
    assert got[3] == [None, None, None]


def test_empty_taxonomy_fails_clearly(spark):
    from feedlens.sources.tables import EmptyTaxonomyError, require_topics

    empty = spark.createDataFrame([], T.StructType([T.StructField("topic_id", T.LongType())]))
    with pytest.raises(EmptyTaxonomyError):
        require_topics(empty)


def test_labels_are_never_read_as_sql(spark):
    labels = ["x${env:HOME}y", "it's \\ \"quoted\"", "é 🎉", "", None]
    rows = [(i, s, [1.0, i / 100]) for i, s in enumerate(labels)] + [(9, "far", [-1.0, 0.0])]
    matrix = topic_matrix(spark, spark.createDataFrame(rows, "topic_id long, label string, vector array<double>"))
    assert [m["label"] for m in matches(spark, matrix, [1.0, 0.0])] == labels


def test_large_taxonomy_matches_a_plain_loop(spark):
    """Many topics, some with equal vectors or labels, scored a few texts at a time."""
    n, width = 20_000, 8
    rng = np.random.default_rng(5)
    vectors = rng.integers(-3, 4, (n, width)).astype(float)
    topics = pd.DataFrame({"topic_id": range(n), "label": [f"l{i % 7000}" for i in range(n)], "vector": vectors.tolist()})
    texts = rng.integers(-3, 4, (60, width)).astype(float)
    matrix = topic_matrix(spark, spark.createDataFrame(topics, "topic_id long, label string, vector array<double>"))
    rows = spark.createDataFrame(pd.DataFrame({"id": range(60), "vec": texts.tolist()}), "id long, vec array<double>")
    got = rows.select("id", vector_bands(matrix, "vec", 10).alias("b")).select("id", matrix.matches("b").alias("m"))
    sizes = [len(s) for s in matrix.broadcast.value.slices(list(texts), list)]
    assert sum(sizes) == 60 and max(sizes) * n <= SLICE_SCORES
    norms = np.sqrt((vectors**2).sum(1))
    for row in got.collect():
        x = texts[row.id]
        scores = [float(v @ x) / (k * np.sqrt(x @ x)) if k else None for v, k in zip(vectors, norms)]
        known = [s for s in scores if s is not None]
        threshold = max(known) - (max(known) - min(known)) * 10 / 100
        best: dict = {}
        for i, s in enumerate(scores):
            if s is not None and s > threshold:
                best[f"l{i % 7000}"] = max(s, best.get(f"l{i % 7000}", s))
        assert {m["label"]: pytest.approx(m["score"]) for m in row.m} == best
        order = [(-m["score"], m["topic_id"]) for m in row.m]
        assert order == sorted(order)


def test_taxonomy_read_in_blocks_gives_the_same_results(spark):
    """Topics with equal vectors, equal labels, no vector or another width, a few at a time in a worker."""
    r = np.random.default_rng(6)
    words = [f"w{i}" for i in range(40)]
    labels = [" ".join(r.choice(words, 3)) for _ in range(150)]
    vectors = [[float(x) for x in v] for v in HASHED.encode(labels)]
    rows = [(i, labels[i % 90], vectors[i % 120]) for i in range(150)] + [(150, "none", None), (151, "short", [1.0]), (152, None, vectors[0])]
    topics = spark.createDataFrame(rows, "topic_id long, label string, vector array<double>")
    texts = [(i % 25, " ".join(r.choice(words, 5)), " ".join(r.choice(words, 9)) if i % 4 else "") for i in range(30)] + [(30, "", None)]
    entries = spark.createDataFrame(texts, "id long, title string, content string").coalesce(2)
    embedded = spark.createDataFrame(
        [(i, [float(x) for x in HASHED.encode([t])[0]]) for i, t, _ in texts] + [(31, None), (32, [2.0])], "id long, vec array<double>"
    )

    def results(matrix):
        text = F.col("title"), F.col("content")
        frames = (
            entries.select("id", "title", variant_bands(matrix, HASHED, *text, 10)),
            entries.select("id", "title", variant_label_counts(matrix, HASHED, *text, [0, 10, 100])),
            embedded.select("id", "vec", vector_bands(matrix, "vec", 30)),
            pair_scores(embedded, matrix, "id", "vec", 10),
        )
        return [sorted(map(repr, df.collect())) for df in frames]

    in_blocks = topic_matrix(spark, topics, max_bytes=40_000)
    assert in_blocks.in_files and len(in_blocks.broadcast.value.files) > 5
    whole = topic_matrix(spark, topics)
    assert not whole.in_files
    assert results(in_blocks) == results(whole)


def test_bands_return_for_a_bounded_number_of_texts(spark):
    topics = spark.createDataFrame([(1, "a", [1.0, 0.0]), (2, "b", [0.0, 1.0])], TOPIC_SCHEMA)
    held = topic_matrix(spark, topics).broadcast.value
    batch = pd.Series([[1.0, float(i)] for i in range(2 * RESULT_TEXTS + 1)])
    parts = list(similarity._parts(batch, held.texts_at_once))
    assert [len(part) for part in parts] == [RESULT_TEXTS, RESULT_TEXTS, 1]
    assert pd.concat(parts).equals(batch)


def test_scoring_takes_little_more_room_than_the_scores():
    r = np.random.default_rng(0)
    vectors = r.integers(0, 5, (5_000, 8)).astype(np.float32)
    topics = pa.table({"id": range(5_000), "label": ["x"] * 5_000, "vector": list(vectors)})
    held, texts = similarity.Topics(topics), r.integers(1, 5, (200, 8)).astype(np.float32)
    tracemalloc.start()
    scores = held.scores(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2.5 * scores.nbytes
    x, y = texts.astype(np.float64), vectors.astype(np.float64)
    lengths = np.sqrt((x**2).sum(1))[:, None] * np.sqrt((y**2).sum(1))
    assert np.array_equal(scores, x @ y.T / np.where(lengths == 0, np.nan, lengths), equal_nan=True)
