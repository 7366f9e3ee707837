"""Physical plan checks: shuffles, Python passes, pruning and limits where they belong."""

from __future__ import annotations

from feedlens import jobs
from feedlens.operators.entries import clean_entries
from feedlens.plans.classify import classify
from feedlens.sources.tables import read_entries, read_topics


def plan(df) -> str:
    """The final physical plan after adaptive execution, root first."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_classifier_has_one_shuffle_and_two_python_passes(spark, sf0001):
    out = classify(clean_entries(read_entries(spark, sf0001, ("entry_id", "title", "content"))),
                   read_topics(spark, sf0001))
    text = plan(out)
    assert text.count("Exchange hashpartitioning(entry_id") == 1
    assert text.count("Exchange") == 1
    assert text.count("ArrowEvalPython") == 2
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "SortMergeJoin"):
        assert bad not in text


def test_newest_entries_are_chosen_before_any_python(spark, sf0001):
    text = plan(jobs._classified(spark, sf0001, n=30))
    top = text.index("TakeOrderedAndProject")
    assert all(pos < top for pos in _positions(text, "ArrowEvalPython"))


def _positions(text: str, word: str) -> list[int]:
    out, i = [], text.find(word)
    while i >= 0:
        out.append(i)
        i = text.find(word, i + 1)
    return out


def test_reports_do_not_read_html(spark, sf0001):
    for job in (jobs.syndicated_articles, jobs.pending_tag_requests, jobs.staging_lineage_gaps):
        text = plan(job(spark, sf0001))
        scans = [line for line in text.split("\n") if "feed_entries" in line and "ReadSchema" in line]
        assert scans, job.__name__
        assert all("content" not in s.split("ReadSchema")[1] for s in scans), job.__name__


def test_windows_have_partition_keys(spark, sf0001):
    import re

    for job in (jobs.feed_topic_profile, jobs.run_label_changes):
        text = plan(job(spark, sf0001))
        windows = [line for line in text.split("\n") if re.search(r"\bWindow \[", line)]
        assert windows, job.__name__
        for line in windows:
            partition = re.search(r"\], \[(.*?)\], \[", line)
            assert partition and partition.group(1).strip(), line
