"""Learned jobs: clustering covers every unmatched entry once; predictions use known categories."""

from __future__ import annotations

import os

import pandas as pd

from feedlens import jobs


def test_unmatched_clusters_cover_each_entry_once(spark, sf001):
    clusters = jobs.cluster_unmatched_entries(spark, sf001).toPandas()
    unmatched = jobs.unmatched_entries(spark, sf001).toPandas()
    assert sorted(clusters.entry_id) == sorted(unmatched.entry_id)
    sizes = clusters.groupby("cluster").entry_id.count()
    assert (clusters.cluster_size == clusters.cluster.map(sizes)).all()


def test_predictions_use_training_categories(spark, sf001):
    feeds = pd.read_parquet(os.path.join(sf001, "feed_sources.parquet"))
    known = set(feeds.category.dropna())
    held = jobs.train_category_model(spark, sf001).toPandas()
    assert set(held.predicted) <= known
    assert (held.predicted == held.category).mean() >= 0.85
    todo = jobs.predict_entry_category(spark, sf001).toPandas()
    uncategorised = set(feeds[feeds.category.isna()].feed_id)
    assert set(todo.feed_id) <= uncategorised
    assert set(todo.predicted) <= known
    assert todo.probability.between(0, 1).all()
