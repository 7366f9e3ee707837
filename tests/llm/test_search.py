"""Ranked search, hard negatives and repeated passages, each against a plain search of everything."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
from corpus_texts import words

from feedlens.llm import hard_negatives, ranked_search, repeated_passages, suffix_array

DOCS = "doc_id long, text string"


def _ranking(docs, queries, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = [Counter(term.findall((t or "").translate(lower))) for _, t in docs]
    sizes = [sum(c.values()) for c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for c in counts for t in c)
    rows = []
    for item, text in queries:
        scored = []
        for (doc_id, _), size, c in zip(docs, sizes, counts):
            score = 0
            for t in set(term.findall((text or "").translate(lower))):
                if c[t]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                    score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * (50 + 50 * size * n // total)))
            if score:
                scored.append((-score, doc_id is None, doc_id))
        best = sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:k]
        rows += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1)]
    return sorted(rows, key=str)


def test_ranked_search_matches_scoring_every_document(spark, monkeypatch):
    r = random.Random(3)
    vocabulary = [f"w{int(r.expovariate(0.05))}" for _ in range(400)] + ["Über", "ÜBER", "a_b", "x1"]
    docs = [(i, " ".join(r.choice(vocabulary) for _ in range(r.randint(1, 60)))) for i in range(300)]
    docs += [(5, docs[5][1]), (5, docs[5][1]), (None, docs[6][1]), (900, None), (901, ""), (902, "!?"), (903, "w1 " * 5000)]
    queries = [(i, " ".join(r.choice(vocabulary) for _ in range(r.randint(1, 12)))) for i in range(20)]
    queries += [(20, None), (21, ""), (22, "unknown"), (None, "W1 w1 w2"), (3, "w3"), (3, "w3")]
    table = spark.createDataFrame(docs, DOCS).selectExpr("*", "1 as query", "2 as score", "'x' as rank").repartition(3)
    items = spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", "7 as doc_id")
    want = _ranking(docs, queries, 10)
    assert sorted(map(tuple, ranked_search.ranked_search(table, items, 10).collect()), key=str) == want
    monkeypatch.setattr(ranked_search, "BLOCK_WORDS", 30)
    monkeypatch.setattr("feedlens.llm.tables.slices.__defaults__", (1500,))
    assert sorted(map(tuple, ranked_search.ranked_search(table, items, 10).collect()), key=str) == want


def test_ranked_search_of_empty_tables(spark):
    none, one = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b")], DOCS)
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.ranked_search(none, queries).count() == 0
    assert ranked_search.ranked_search(one, queries.limit(0)).count() == 0


def test_no_document_is_taken_up_that_cannot_reach_the_best():
    rare, common = np.array([0, 1]), np.arange(100)
    found, scores = ranked_search.best_documents([(100, common, np.full(100, 5)), (2, rare, np.array([50, 40]))], 100, 2)
    assert found.tolist() == [0, 1] and scores.tolist() == [55, 45]


def _negatives(rows, positives, negatives, least, most):
    out = []
    for a, label, x in rows:
        if a % 10:
            continue
        score = {b: sum(p * q for p, q in zip(x, y)) for b, _, y in rows}
        labels = {b: m for b, m, _ in rows}
        order = sorted((b for b in score if b != a), key=lambda b: (-score[b], b))
        for p in [b for b in order if labels[b] == label][:positives]:
            fits = [b for b in order if labels[b] != label and least * score[p] <= 100 * score[b] <= most * score[p]]
            out += [(a, p, rank, b, score[p], score[b]) for rank, b in enumerate(fits[:negatives], 1)]
    return sorted(out)


def test_hard_negatives_match_comparing_every_two(spark, monkeypatch):
    r = random.Random(5)
    centres = [[r.gauss(0, 40) for _ in range(12)] for _ in range(6)]
    rows = []
    for i in range(500):
        centre = r.choice(centres)
        rows.append((i, r.randrange(4), [float(round(c + r.gauss(0, 15))) for c in centre]))
    rows += [(500 + i, i % 4, rows[0][2]) for i in range(60)] + [(600, 1, [0.0] * 12), (610, 2, [1.0, 2.0])]
    odd = [(None, 1, [1.0] * 12), (700, None, [1.0] * 12), (710, 1, None), (720, 1, [1.0, None]), (730, 1, [math.nan] * 12), (740, 1, [math.inf] * 12)]
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 64)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    table = spark.createDataFrame(rows + odd, "id long, label long, vector array<double>").selectExpr("*", "1 as length", "2 as asked")
    found = hard_negatives.hard_negatives(table.repartition(3), table["id"] % 10 == 0)
    want = _negatives([(i, m, x + [0.0] * (12 - len(x))) for i, m, x in rows], 5, 3, 50, 95)
    assert len(want) > 300 and sorted(map(tuple, found.collect())) == want
    assert hard_negatives.hard_negatives(table.limit(0), table["id"] % 10 == 0).count() == 0


def test_ranges_lose_no_direction():
    r = np.random.default_rng(1)
    x = r.normal(size=(300, 4))
    x /= np.linalg.norm(x, axis=1)[:, None]
    for a in x[:20]:
        for cosine in (0.1, 0.5, 0.9):
            near = x[x @ a >= cosine]
            for f in range(4):
                low, high = hard_negatives.feasible_range(float(a[f]), cosine)
                assert ((near[:, f] >= low) & (near[:, f] <= high + 1e-9)).all()


def test_suffixes_are_sorted_and_their_repeats_found(monkeypatch):
    r = random.Random(2)
    for size in (0, 1, 7, 60, 300):
        for length in (1, 9, 40):
            for data in (bytes(r.choice(b"ab") for _ in range(size)), (b"abcabcd" * size)[:size]):
                monkeypatch.setattr(suffix_array, "LANES", r.randint(1, 20))
                text = np.frombuffer(data, np.uint8)
                assert suffix_array.suffix_array(text).tolist() == sorted(range(size), key=lambda i: data[i:])
                counts = Counter(data[i : i + length] for i in range(size - length + 1))
                want = [i + length <= size and counts[data[i : i + length]] > 1 for i in range(size)]
                assert suffix_array.repeated(text, length).tolist() == want


def _without_repeats(texts, length):
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(b and not a for a, b in zip([False, *gone], gone))
        yield len(t), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()


def test_repeated_passages_match_counting_every_string(spark, monkeypatch):
    r = random.Random(4)
    base = [words(r.randint(3, 50), i) + " é" for i in range(9)]
    line = words(7, 99)
    texts = [None, "", "a" * 40, "a" * 41, "b" * 130, "ab" * 40, "x" * 39, "abcdefg" * 30, base[0], base[0], base[0][:60]]
    for i in range(60):
        a, b = r.choice(base), r.choice(base)
        texts.append(a[: r.randint(0, len(a))] + words(1, i) + b[r.randint(0, len(b)) :] + line * (i % 2) + words(9, 100 + i))
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).selectExpr("*", "1 as shard", "2 as begin", "'x' as anchor")
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 3000)
    want = list(_without_repeats([(t or "").encode() for t in texts], 40))
    # Also with a line that counts as frequent.
    for most in (20_000, 5):
        monkeypatch.setattr(repeated_passages, "MOST_STRETCHES", most)
        rows = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs.repartition(3), 40).collect()}
        found = [(*rows[i][1:4], hashlib.sha256(rows[i].kept).hexdigest()) for i in range(len(texts))]
        assert found == want
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0
    same = spark.createDataFrame([(None, "y" * 250), (1, "z" * 300), (1, "z" * 300)], DOCS)
    removed = [tuple(r)[:4] for r in repeated_passages.remove_repeated_passages(same).collect()]
    assert sorted(removed, key=str) == [(1, 300, 300, 1), (1, 300, 300, 1), (None, 250, 250, 1)]
