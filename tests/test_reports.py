"""Reports against plain pandas computations over the same inputs."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from feedlens import jobs
from feedlens.functions.text import clean_html_value
from feedlens.operators.encoders import HashedBagOfWords
from feedlens.plans import graph, reports
from feedlens.sources.tables import SchemaMismatchError, read_input


@pytest.fixture(scope="module")
def wide(spark, sf001):
    rows = jobs.classify_entries_hashed(spark, sf001).toPandas().drop(columns=["created_at"])
    entries = pd.read_parquet(os.path.join(sf001, "feed_entries.parquet"))
    latest = entries.sort_values("changed_at").groupby("entry_id").tail(1)[["entry_id", "feed_id", "created_at"]]
    return rows.merge(latest, on="entry_id")


def _labels(row):
    return set(row["related_topic_with_title"]) | set(row["related_topic_with_content"]) | set(
        row["related_topic_with_title_and_content"])


def test_topic_trends_and_feed_profile(spark, sf001, wide):
    per = [(r.entry_id, r.feed_id, r.created_at, lab) for _, r in wide.iterrows() for lab in _labels(r)]
    df = pd.DataFrame(per, columns=["entry_id", "feed_id", "created_at", "label"])
    days = df.dropna(subset=["created_at"]).assign(day=lambda d: d.created_at.dt.tz_convert("UTC").dt.date)
    expected = days.groupby(["day", "label"]).entry_id.nunique().to_dict()
    got = {(r.day, r.label): r.n_entries for r in jobs.topic_trends_daily(spark, sf001).collect()}
    assert got == expected
    counts = df.groupby(["feed_id", "label"]).entry_id.nunique().reset_index(name="n")
    top = {}
    for feed, grp in counts.groupby("feed_id"):
        ranked = sorted(zip(grp.label, grp.n), key=lambda x: (-x[1], x[0].encode("utf-8")))[:5]
        for i, (label, n) in enumerate(ranked, 1):
            top[(feed, i)] = (label, n)
    got = {(r.feed_id, r.rank): (r.label, r.n_entries) for r in jobs.feed_topic_profile(spark, sf001).collect()}
    assert got == top


def test_label_summary_and_quantiles(spark, sf001, wide):
    scores = defaultdict(list)
    for _, r in wide.iterrows():
        for label, s in zip(r.related_topic_with_title, r.prediction_score_title):
            scores[label].append(s)
    got = {r.label: r for r in jobs.label_score_summary(spark, sf001).collect()}
    assert set(got) == set(scores)
    for label, values in scores.items():
        assert got[label].n_entries == len(values)
        assert got[label].mean_score == pytest.approx(np.mean(values))
        assert (got[label].min_score, got[label].max_score) == (min(values), max(values))
    for r in jobs.approx_score_quantiles(spark, sf001).collect():
        values = sorted(scores[r.label])
        n = len(values)
        assert r.n_entries == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r.label, q)


def test_approx_distinct_titles_within_bound(spark, sf001):
    entries = pd.read_parquet(os.path.join(sf001, "feed_entries.parquet"))
    latest = entries.sort_values("changed_at").groupby("entry_id").tail(1)
    latest = latest.assign(t=latest.title.map(clean_html_value))
    exact = latest.groupby("feed_id").t.nunique().to_dict()
    for r in jobs.approx_distinct_titles_by_feed(spark, sf001).collect():
        assert abs(r.approx_titles - exact[r.feed_id]) <= max(0.05 * exact[r.feed_id], 1)


def test_syndicated_and_repeated_titles(spark):
    day = [None, dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)]
    rows = [(1, 10, "h1", "T", day[2]), (2, 11, "h1", "<b>T</b>", day[1]),
            (3, 10, "h1", "t", None), (4, 12, "h2", None, None), (5, 12, "h3", "", day[1])]
    entries = spark.createDataFrame(rows, "entry_id bigint, feed_id bigint, hash string, title string, "
                                          "created_at timestamp")
    from feedlens.plans import reports

    syn = reports.syndicated_articles(entries).collect()
    assert [(r.hash, r.n_entries, r.n_feeds, r.first_entry_id) for r in syn] == [("h1", 3, 2, 2)]
    rep = {r.title: (r.n_entries, r.n_raw_variants, r.oldest_entry_id)
           for r in reports.repeated_titles(entries).collect()}
    assert rep == {"T": (2, 2, 2), "": (2, 1, 5)}


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_graph_jobs_on_a_built_graph(spark):
    # Label arrays made up for the test: a-b-c chain seen 3 times, d-e twice (below the edge bound).
    # Pairs that two variants of one entry repeat count once.
    arrays = [(i, [["a", "b"], [], ["b", "a"]]) for i in range(3)] + [(10 + i, [["c", "b"]]) for i in range(3)] + \
             [(20 + i, [["d", "e"], ["d", "e"]]) for i in range(2)] + [(30, [["f"]])]
    df = spark.createDataFrame(arrays, "entry_id bigint, labels array<array<string>>")
    nodes, edges = graph.graph_nodes(df), graph.co_selection_edges(df, 3)
    edge_rows = [(r.a, r.b, r.weight) for r in edges.collect()]
    assert sorted(edge_rows) == [("a", "b", 3), ("b", "c", 3)]
    comps = {r.label: (r.component, r.component_size) for r in graph.connected_components(nodes, edges).collect()}
    assert comps == _components("abcdef", [(a, b) for a, b, _ in edge_rows])
    ranks = {r.label: r.rank_score for r in graph.page_rank(nodes, edges).collect()}
    assert sum(ranks.values()) == pytest.approx(1.0)
    labels = sorted("abcdef")
    n = len(labels)
    w = defaultdict(float)
    for a, b, k in edge_rows:
        w[(a, b)] += k
        w[(b, a)] += k
    out = {u: sum(k for (x, _), k in w.items() if x == u) for u in labels}
    r = {u: 1 / n for u in labels}
    for _ in range(1000):
        dangling = sum(r[u] for u in labels if out[u] == 0)
        r = {v: 0.15 / n + 0.85 * (dangling / n + sum(r[u] * w[(u, v)] / out[u] for u in labels if w[(u, v)]))
             for v in labels}
    for label in labels:
        assert ranks[label] == pytest.approx(r[label], abs=1e-10)


def test_declared_schema_is_enforced(spark, scratch):
    # A copy of the taxonomy whose key column is text, made up for the test.
    pd.DataFrame({"topic_id": ["1"], "topic": ["a"], "url": [None], "status": ["active"]}).to_parquet(
        os.path.join(scratch, "taxonomy_topics.parquet"))
    with pytest.raises(SchemaMismatchError):
        read_input(spark, scratch, "taxonomy_topics")


def test_a_long_chain_is_one_component(spark):
    nodes = spark.range(3000).selectExpr("id as label")
    edges = spark.range(2999).selectExpr("id as a", "id + 1 as b")
    found = graph.connected_components(nodes, edges).select("component", "component_size").distinct().collect()
    assert [tuple(r) for r in found] == [(0, 3000)]


def test_topic_paths_match_counting_every_entry(spark, sf0001):
    encoder = HashedBagOfWords()
    entries = pd.read_parquet(os.path.join(sf0001, "feed_entries.parquet")).sort_values("changed_at").groupby("entry_id").tail(1)
    topics = pd.read_parquet(os.path.join(sf0001, "taxonomy_topics.parquet"))["topic"].tolist()
    vectors = encoder.encode(topics).astype(float)
    under = defaultdict(set)
    for entry_id, title, content in zip(entries["entry_id"], entries["title"], entries["content"]):
        title, content = clean_html_value(title), clean_html_value(content)
        for text in [title] + [content, title + content] * (content != ""):
            x = encoder.encode([text])[0].astype(float)
            with np.errstate(divide="ignore", invalid="ignore"):
                scores = vectors @ x / (np.sqrt((vectors * vectors).sum(1)) * np.sqrt(x @ x))
            if not np.isnan(scores).all():
                high, low = np.nanmax(scores), np.nanmin(scores)
                for i in np.flatnonzero(scores > high - (high - low) * 10 / 100):
                    pieces = topics[i].split(":")
                    for n in range(len(pieces) + 1):
                        under[n, ":".join(pieces[:n])].add(entry_id)
    got = {(r.level, r.path): r.n_entries for r in jobs.topic_path_counts(spark, sf0001).collect()}
    assert got == {k: len(v) for k, v in under.items()}


def test_topic_paths_without_entries_keep_the_root(spark):
    none = "array<struct<label: string>>"
    matched = spark.createDataFrame([(1, [], [], None)], f"entry_id long, t_matches {none}, c_matches {none}, tc_matches {none}")
    assert [tuple(r) for r in reports.topic_paths(matched.limit(0)).collect()] == [(0, "", 0)]
