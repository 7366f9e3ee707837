"""Changes of the taxonomy against classifying everything anew, and topic rules against plain counts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from feedlens import jobs
from feedlens.operators.entries import clean_entries
from feedlens.plans import classify as cls
from feedlens.plans import taxonomy
from feedlens.sources.tables import read_entries, read_input, read_topics


def _long(df):
    return {(r.entry_id, r.content_type): (r.related_topics, [round(s, 9) for s in r.scores]) for r in df.collect()}


def _everything(cleaned, topics):
    """Every scored text's labels and scores, by classifying it against all ``topics``."""
    matched = cls.match_variants(cleaned, cls.taxonomy_matrix(topics, cls.HASHED), cls.HASHED)
    rows = F.array(*[F.struct(
        F.lit(name).alias("content_type"), F.col(f"{p}_scored").alias("scored"),
        F.transform(f"{p}_matches", lambda m: m["label"]).alias("related_topics"),
        F.transform(f"{p}_matches", lambda m: m["score"]).alias("scores")) for name, p in cls.VARIANTS])
    return _long(matched.select("entry_id", F.inline(rows)).where("scored"))


def test_updated_results_equal_classifying_everything(spark, sf0001, scratch):
    rows = _long(jobs.update_taxonomy(spark, sf0001, scratch))
    before, after = read_topics(spark, sf0001), spark.read.parquet(f"{scratch}/taxonomy")
    changes = Counter(r.change for r in spark.read.parquet(f"{scratch}/changes").collect())
    assert changes["dropped"] == before.where("status = 'retired'").count() > 0 and changes["adopted"] > 0
    cleaned = clean_entries(read_entries(spark, sf0001, ("entry_id", "title", "content"))).cache()
    old, new = _everything(cleaned, before), _everything(cleaned, after)
    assert rows == {k: v for k, v in new.items() if v != old[k]}
    assert spark.read.parquet(f"{scratch}/scored_staging").count() == len({k[0] for k in rows})


@pytest.mark.parametrize("drop, add", [([], ["zebra topic"]), ([3], []), ([], []), ([1, 2], ["alpha beta", "alpha"])])
def test_only_open_entries_are_scored_again(spark, drop, add):
    before = spark.createDataFrame([(1, "alpha"), (2, "x:beta"), (3, "gamma delta"), (4, "delta")], "topic_id long, topic string")
    after = before.where(~F.col("topic_id").isin(drop)).unionByName(
        spark.createDataFrame([(10 + i, t) for i, t in enumerate(add)], before.schema))
    texts = ["alpha", "beta gamma", "delta delta gamma", "", "nothing known", "zebra alpha", "alpha beta beta"]
    cleaned = spark.createDataFrame(
        [(i, t, texts[i - 3]) for i, t in enumerate(texts)], "entry_id long, title_text string, content_text string").cache()
    scored = taxonomy.scored_entries(cleaned, before, cls.HASHED, 10)
    changed = taxonomy.changed_results(scored, before, after, cls.HASHED, 10)
    old, new = _everything(cleaned, before), _everything(cleaned, after)
    assert _long(changed.select("entry_id", F.inline("changes"))) == {k: v for k, v in new.items() if v != old[k]}


def test_a_filter_on_results_scores_no_text_again(spark, capsys):
    topics = spark.createDataFrame([(1, "alpha"), (2, "beta")], "topic_id long, topic string")
    texts = spark.createDataFrame([(1, "alpha", "beta"), (2, "none", "")], "entry_id long, title_text string, content_text string")
    matched = cls.match_variants(texts, cls.taxonomy_matrix(topics, cls.HASHED), cls.HASHED, 10)
    found = matched.where(F.size("t_matches") > 0)
    assert [r.entry_id for r in found.collect()] == [1]
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_adopted_topics_are_frequent_and_new(spark):
    replies = [(i, i, "AI , Data." if i % 2 else "ai, a:b, , Sports") for i in range(200)] + [(300, 300, "once"), (301, 301, "rare, rare"), (302, 302, None)]
    table = spark.createDataFrame(
        [(r, e, 1, None, t) for r, e, t in replies], "reply_id long, entry_id long, attempt int, requested_at timestamp, text string")
    topics = spark.createDataFrame([(1, "x: SPORTS.:y", "retired")], "topic_id long, topic string, status string")
    adopted = taxonomy.adopted_topics(table, topics)
    assert sorted(r.topic for r in adopted.collect()) == ["ai", "data"]
    renewed = taxonomy.renewed_taxonomy(topics, adopted)
    assert [tuple(r) for r in renewed.orderBy("topic_id").collect()] == [(2, "ai", "active"), (3, "data", "active")]


def _rules(rows, share, least, confidence):
    n = len(rows)
    sets = Counter(s for _, topics, _ in rows for k in range(1, len(topics) + 1) for s in combinations(sorted(topics), k))
    carried = Counter(label for _, _, labels in rows for label in labels)
    out = {}
    for s, n_set in sets.items():
        if 100 * n_set >= share * n and n_set >= least:
            both = Counter(label for _, topics, labels in rows if set(s) <= set(topics) for label in labels)
            out |= {(s, label): (n_set, k, round(k / n_set, 9), round(k / n_set * n / carried[label], 9))
                    for label, k in both.items() if 100 * k >= confidence * n_set}
    return out


def test_rules_equal_plain_counts(spark):
    r = random.Random(2)
    rows = [(i, sorted({r.choice("abcdefé") for _ in range(r.randint(0, 5))}), sorted({r.choice("XYZW") for _ in range(r.randint(0, 3))}))
            for i in range(120)]
    table = spark.createDataFrame(rows, "entry_id long, topics array<string>, labels array<string>")
    for share, least in ((5, 5), (10, 5), (1, 5), (1, 119), (5, 500)):
        got = {(tuple(x.topics), x.label): (x.n_set, x.n_both, round(x.confidence, 9), round(x.lift, 9))
               for x in taxonomy.topic_rules(table, share, least).collect()}
        assert got == _rules(rows, share, least, 10)


def test_rules_of_the_tables(spark, sf001):
    rules = jobs.generated_topic_rules(spark, sf001).collect()
    tagged = taxonomy.tagged_entries(jobs._matched(spark, sf001), read_input(spark, sf001, "model_replies"))
    want = _rules([tuple(r) for r in tagged.collect()], 5, 5, 10)
    assert len(rules) == len(want) > 0


def test_rules_gather_no_entries(spark, scratch):
    rows = [(i, ["a", "b"], ["X"]) for i in range(20)]
    spark.createDataFrame(rows, "entry_id long, topics array<string>, labels array<string>").write.parquet(f"{scratch}/tagged")
    rules = taxonomy.topic_rules(spark.read.parquet(f"{scratch}/tagged"))
    joins = [line for line in rules._jdf.queryExecution().executedPlan().toString().splitlines() if "BroadcastHashJoin" in line]
    assert not [line for line in joins if "entry_id" in line or "BuildLeft" in line]
    assert {(tuple(r.topics), r.n_both) for r in rules.collect()} == {(("a",), 20), (("b",), 20), (("a", "b"), 20)}
