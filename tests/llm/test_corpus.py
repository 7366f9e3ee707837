"""Similar documents, mixing, shards and the page archive."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from corpus_texts import words
from pyspark.sql import functions as F

from feedlens.llm import mixing, page_archive, sharding, similar_documents
from feedlens.llm.similar_documents import shingle_set


def _groups(texts, n_words, percent):
    """Component ids by comparing every two texts."""
    sets = [set(shingle_set((t or "").encode(), n_words).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return sets, group


def test_groups_match_comparing_every_two(documents):
    base, passage = words(120, 1).split(), words(60, 2)
    texts = [None, "", "two words", "Two  words", "word"]
    for i in range(12):  # a chain: neighbours are similar, its ends are not
        texts.append(" ".join(base[:i * 4] + ["changed"] * 3 + base[i * 4 + 3 :] + base[:i]))
    texts += [f"{passage} {words(40 + i, 10 + i)}" for i in range(8)] + [passage, passage, words(300, 3), words(300, 3) + " end"]
    for n_words, percent in ((4, 85), (5, 80)):
        sets, group = _groups(texts, n_words, percent)
        rows = {r.doc_id: r for r in similar_documents.similar_documents(documents(texts), n_words, percent).collect()}
        assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
        assert [rows[i].component_id for i in range(len(texts))] == group


def test_rows_with_repeated_or_null_ids_are_documents_too(spark):
    a, b, c = words(50, 1), words(50, 2), words(50, 3)
    rows = [(1, a), (1, a), (2, a), (3, b), (3, c), (None, c), (None, words(50, 4)), (None, None), (5, None), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in similar_documents.similar_documents(docs).collect()]
    want = [(1, 46, 1)] * 2 + [(2, 46, 1), (3, 46, 3), (3, 46, 3), (None, 46, 3), (None, 46, None), (None, 0, None)]
    want += [(5, 0, 5)] * 2 + [(6, 0, 6)]
    assert sorted(found, key=str) == sorted(want, key=str)
    kept = [tuple(r) for r in similar_documents.distinct_documents(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (3, b), (3, c), (None, words(50, 4)), (None, None), (5, None), (6, "")], key=str)


def test_large_gatherings_are_dealt_to_several_tasks(documents, monkeypatch):
    monkeypatch.setattr(similar_documents, "TASK_SHINGLES", 400)
    base = words(60, 1).split()
    texts = [" ".join(base[:i] + ["x"] + base[i + 1 :]) for i in range(40)] + [words(60, s) for s in range(2, 9)]
    groups = similar_documents.similar_documents(documents(texts)).groupBy("component_id").count().collect()
    assert sorted(r["count"] for r in groups) == [1] * 7 + [40]


def test_mix_reaches_its_targets_and_repeats_itself(documents):
    texts = [None, "", *(words(5 + i % 40, i) for i in range(600))]
    docs = documents(texts, sources=("b", None, "a", "b", "b"))
    sized = docs.select("doc_id", "source", mixing.n_words(F.col("text")).alias("n_words"))
    total = sized.agg(F.sum("n_words")).first()[0]
    mix = mixing.mixed_documents(docs)
    assert mix.columns == docs.columns
    taken = defaultdict(int)
    for r in mix.select("source", mixing.n_words(F.col("text")).alias("w")).collect():
        taken[r.source] += r.w
    sizes = {r.source: r.s for r in sized.groupBy("source").agg(F.sum("n_words").alias("s")).collect()}
    # In order a, b, null the sources weigh 3, 1, 2: a and null stop at twice their size.
    want = {"a": 2 * sizes["a"], None: 2 * sizes[None]}
    want["b"] = 1.5 * total - sum(want.values())
    assert all(abs(taken[s] - want[s]) <= 22 for s in want), (taken, want)
    assert mix.where("text is null or trim(text) = ''").count() == 0
    copies = lambda df: sorted(r.doc_id for r in df.select("doc_id").collect())
    assert copies(mix) == copies(mixing.mixed_documents(docs.repartition(7)))
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_scripts_without_case_weigh_like_lower_case(documents):
    docs = documents(["lower case", "这是一个句子", "هذه جملة", "यह एक वाक्य है", "UPPER CASE", None])
    weights = [r.w for r in docs.select("doc_id", mixing.lower_case_share(F.col("text")).alias("w")).orderBy("doc_id").collect()]
    assert min(weights[:4]) > 0.7 and weights[4:] == [0.05, 0.05]


def test_shards_have_equal_bytes_and_gapless_slots(documents):
    texts = [None, "", *(words(10 + i % 7, i) for i in range(700)), *["the same text " * 5] * 300]
    docs = documents(texts)
    placed = sharding.shard_documents(docs, n_shards=4, ranges_per_shard=2)
    rows = placed.collect()
    assert placed.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"] and len(rows) == len(texts)
    size, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        size[r.shard] += len((r.text or "").encode()) + 8
        slots[r.shard].append(r.slot)
    assert set(size) == {0, 1, 2, 3} and max(size.values()) - min(size.values()) < 0.05 * sum(size.values()) / 4 + 200
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_archive_gives_back_exact_records(spark, scratch):
    page, other = "<p>é\r\n\r\n</p>" * 200, "<b>small</b>"
    pages = spark.createDataFrame(
        [(1, "http://a.example/1", page), (2, None, page), (3, "http://a.example/3", other), (4, "x\r\ny", other), (5, "u", None), (9, "u", page)],
        "page_id long, url string, html string",
    )
    page_archive.write_archive(pages, f"{scratch}/archive")
    headers = {r.page_id: r for r in page_archive.read_headers(spark, f"{scratch}/archive").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in headers.items()} == {
        1: ("revisit", 9), 2: ("revisit", 9), 3: ("response", None), 4: ("response", None), 5: ("response", None), 9: ("response", None)
    }
    assert page_archive.read_payloads(spark, f"{scratch}/archive").count() == 3
    records = {r.page_id: bytes(r.record) for r in page_archive.read_records(spark, f"{scratch}/archive").collect()}
    for page_id, html in ((9, page), (3, other), (5, "")):
        head, _, body = records[page_id].partition(b"\r\n\r\n")
        assert body == html.encode() and f"Content-Length: {len(body)}".encode() in head
        assert f"sha1:{hashlib.sha1(body).hexdigest()}".encode() in head
        assert re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", head)
    assert records[1].endswith(b"Content-Length: 0\r\n\r\n") and b"\r\nWARC-Target-URI: x%0Ay\r\n" in records[4]
