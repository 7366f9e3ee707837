"""The corpus jobs over a small folder of tables, each column against plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest
from corpus_texts import words

import corpus_pipeline
from feedlens.llm import (
    decontaminate,
    mixing,
    page_archive,
    personal_data,
    quality_rules,
    sharding,
    similar_documents,
)

KINDS = ("email", "ip", "card", "phone")
# Addresses and numbers made up for this test.
TEXTS = [
    None, "", " \n", "one two", words(70, 1), words(70, 1), words(70, 1) + " end", f"{words(60, 2)} {words(20, 9)} {words(5, 3)}",
    "é write to a.b+c@mail.example.org, or x@y; 10.0.0.255 and 300.1.1.1 and 1.2.3.4.5",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, call +49 (30) 1234-5678 or +12 3", "go on " * 60,
    "the same line\nthe same line\n\nthe same line\n# a | b $ <c>", *(words(60 + i, 20 + i) for i in range(40)), words(3000, 5),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    sources = ("b", None, "a")
    docs = [(i, t, "en", sources[i % 3], len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{base}/documents.parquet")
    items = [(1, words(20, 9)), (2, "one two"), (3, None), (None, words(12, 21))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    page = "<p>é</p>" * 200
    pages = [(1, "u", page), (2, "v", page), (3, None, None), (4, "w", ""), (5, "w", "<b>x</b>"), (6, "w", "<b>x</b>")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{base}/pages.parquet")
    return base


def _rows(df, key="doc_id"):
    found = df.collect()
    rows = {r[key]: r for r in found}
    assert len(rows) == len(found)
    return rows


def _luhn(digits):
    total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(int(c) for c in reversed(digits)))
    return total % 10 == 0


def _base_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [(m.start(), KINDS.index(k), m.end()) for k, (p, fits) in checks.items() for m in re.finditer(p, text or "") if fits(m[0])]
    return [(KINDS[k], a, b) for a, k, b in sorted(found)]


def test_personal_data(spark, folder):
    rows = _rows(personal_data.document_personal_data(spark, folder))
    for i, text in enumerate(TEXTS):
        spans = _base_spans(text)
        counts = Counter(k for k, _, _ in spans)
        assert tuple(rows[i][f"n_{k}"] for k in KINDS) == tuple(counts[k] for k in KINDS), text
        joined = [f"{k}:{a}:{b}" for k, a, b in spans]
        assert rows[i].base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert set(joined) <= set(rows[i].spans.split(","))


def test_benchmark_passages(spark, folder):
    rows = _rows(decontaminate.document_contamination(spark, folder))
    hits = {i: (r.n_hit, r.n_items) for i, r in rows.items() if r.contaminated}
    assert hits == {3: (2, 1), 7: (20, 1), **{i: h for i, h in hits.items() if i not in (3, 7)}}
    passage = words(12, 21)
    assert all((i in hits) == any(p in (t or "") for p in (passage, words(20, 9), "one two")) for i, t in enumerate(TEXTS))
    assert rows[7].items_sha256 == hashlib.sha256(b"1").hexdigest() and rows[0].n_words == 0


def test_quality(spark, folder):
    rows = _rows(quality_rules.document_quality(spark, folder))
    for i, text in enumerate(TEXTS):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        repeated = {k + j for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w)) and not (r.base_failed and r.kept)


def test_groups(spark, folder):
    rows = _rows(similar_documents.document_groups(spark, folder))
    assert [rows[i].component_id for i in (4, 5, 6)] == [4, 4, 4]
    assert all(rows[i].component_id == i for i in range(len(TEXTS)) if i not in (5, 6))
    assert (rows[0].n_shingles, rows[3].n_shingles, rows[4].n_shingles) == (0, 1, 67)


def test_mix(spark, folder):
    rows = _rows(mixing.document_mix(spark, folder))
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in TEXTS]
    assert [rows[i]["size"] for i in range(len(TEXTS))] == sizes
    by_source = {s: sum(sizes[k::3]) for k, s in enumerate(("b", None, "a"))}
    assert all(r.source_size == by_source[r.source] and r.taken <= 2 * r["size"] for r in rows.values())
    targets = {r.source: r.target for r in rows.values()}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes)) and all(t <= 2 * by_source[s] + 1e-6 for s, t in targets.items())


def test_shards(spark, folder):
    rows = _rows(sharding.document_shards(spark, folder))
    slots = {}
    for i, text in enumerate(TEXTS):
        data, r = (text or "").encode(), rows[i]
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 8, zlib.crc32(data), "bytes") and r.grown_shard is None
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_pages(spark, folder):
    rows = _rows(page_archive.archived_pages(spark, folder), "page_id")
    page = ("<p>é</p>" * 200).encode()
    want = {1: (page, "revisit", 2), 2: (page, "response", None), 3: (b"", "response", None), 4: (b"", "response", None),
            5: (b"<b>x</b>", "response", None), 6: (b"<b>x</b>", "response", None)}
    assert {i: tuple(r)[1:] for i, r in rows.items()} == {
        i: (len(data), hashlib.sha1(data).hexdigest(), kind, refers) for i, (data, kind, refers) in want.items()}


def test_pipeline(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in rows}
    # Short and repetitive texts, copies and the document with a passage are gone.
    assert kept and not kept & {0, 1, 2, 3, 5, 6, 7, 10} and {r.shard for r in rows} <= set(range(24))
