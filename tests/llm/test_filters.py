"""Quality rules, licenses and benchmark passages, each against a plain reading of single texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from corpus_texts import words

from feedlens.llm import decontaminate, licenses, quality_rules

ODD = [None, "", " \t\n", "one", "a b c", "x\x85y z", "long" * 5000]


def test_measurements_match_a_plain_count(documents):
    texts = [*ODD, "a b c a b c a", "the line\nthe line\n\n \nother", "A!! # b | c $$", words(60, 1), "go " * 80, words(60, 1)]
    rows = {r.doc_id: r for r in quality_rules.quality_ledger(documents(texts)).collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(found[k : k + 3]) for k in range(len(found) - 2)]
        many = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if many[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(found), sum(map(len, found)), len(covered)), text
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))


def test_policies_keep_whole_rows_and_ablations_add_up(documents):
    docs = documents([words(60, 1), "go " * 80, "few words", words(60, 2).upper(), None])
    kept = quality_rules.passing_documents(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [0]
    rules = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.rule_ablations(quality_rules.quality_ledger(docs), "strict").collect()}
    assert rules["upper_case"] == (1, 1) and rules["few_words"][0] == 2
    assert quality_rules.passing_documents(docs.limit(0)).count() == 0


def test_notices_are_found_anywhere_in_a_text(spark, documents):
    texts = [*ODD]
    for i in range(4):  # at every offset within a window
        texts += [f"{words(20 + i, i)} Released under the MIT License. {words(9, 7)}"]
    texts += ["This work is licensed under the GNU General Public License, version 3.", "under the MIT roof", words(50, 3)]
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(documents(texts), licenses.license_notices(spark)).collect()}
    assert [found[i] for i in range(len(texts))] == [[]] * 7 + [["MIT"]] * 4 + [["GPL-3.0"], [], []]


def _gnu(name, version):
    return (
        f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the "
        f"Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )


def test_members_of_a_license_family_are_told_apart(spark, documents):
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: [...] in the documentation and/or other materials provided with the distribution.\n{}"
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
    )
    third = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse products.\n"
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    texts = {
        _gnu("General", "2"): "GPL-2.0",
        _gnu("General", "3"): "GPL-3.0",
        _gnu("Lesser General", "2.1"): "LGPL-2.1",
        _gnu("Lesser General", "3"): "LGPL-3.0",
        _gnu("Affero General", "3"): "AGPL-3.0",
        _gnu("General", "2").replace(" of the License", ""): "GPL-2.0",
        "Licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        _gnu("General", "3") + " Use the GNU Lesser General Public License instead, or the GNU Affero General Public License.": "GPL-3.0",
        bsd.format(""): "BSD-2-Clause",
        bsd.format("3. " + third): "BSD-3-Clause",
        bsd.format("* " + third): "BSD-3-Clause",
        bsd.format("3. All advertising materials mentioning features or use of this software must display the following "
                   "acknowledgement: [...]\n4. " + third): "BSD-4-Clause",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        cc.format(""): "CC-BY-4.0",
        cc.format("-ShareAlike"): "CC-BY-SA-4.0",
        cc.format("-NonCommercial"): "CC-BY-NC-4.0",
        cc.format("-NoDerivatives"): "CC-BY-ND-4.0",
        cc.format("-NonCommercial-ShareAlike"): "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
    }
    found = licenses.find_licenses(documents(list(texts)), licenses.license_notices(spark)).orderBy("doc_id").collect()
    assert [(r.licenses, r.n_notices) for r in found] == [([name], 1) for name in texts.values()]


def test_notices_shorter_than_a_shingle_are_found_only_where_they_stand(spark, documents):
    mit = "Released under the MIT License."
    texts = [*ODD, "All rights reserved.", f"{words(30, 1)} ALL RIGHTS\nreserved {words(9, 2)}", mit, f"{mit} All rights reserved.", "all rights are reserved"]
    found = {r.doc_id: (r.licenses, r.n_notices) for r in licenses.find_licenses(documents(texts), licenses.license_notices(spark)).collect()}
    reserved = "LicenseRef-All-Rights-Reserved"
    assert [found[i] for i in range(7)] == [([], 0)] * 7
    assert [found[i] for i in range(7, len(texts))] == [([reserved], 1), ([reserved], 1), (["MIT"], 1), ([reserved, "MIT"], 2), ([], 0)]
    # A notice without words is in no text.
    notices = licenses.license_notices(spark, (("empty", "..."), ("one", "word"), ("four", "a b c d")))
    found = licenses.find_licenses(documents(["", "A word", "a b c d word", "a b c"]), notices).orderBy("doc_id").collect()
    assert [r.licenses for r in found] == [[], ["one"], ["four", "one"], []]


def test_notices_equal_a_comparison_with_every_notice(spark, documents):
    r = random.Random(4)

    def shingles(text):
        found = text.split()
        return {tuple(found[i : i + 5]) for i in range(len(found) - 4)}

    notices = [(f"license {i}", " ".join(r.choices("abcdefgh", k=r.randrange(5, 40)))) for i in range(12)]
    texts = []
    for i in range(150):  # notices whole, cut short, or with a word changed, between other words
        held = r.choice(notices)[1].split()
        held = held[r.randrange(3) : len(held) - r.randrange(3)]
        if i % 3 == 0:
            held[r.randrange(len(held))] = "z"
        texts.append(" ".join([*r.choices("abcdefgh", k=r.randrange(9)), *held, *r.choices("abcdefgh", k=r.randrange(9))]))
    wanted = [sorted(k for k, n in notices if len(shingles(n) & shingles(t)) >= 0.9 * len(shingles(n))) for t in texts]
    found = licenses.find_licenses(documents(texts), licenses.license_notices(spark, tuple(notices))).orderBy("doc_id").collect()
    assert [row.licenses for row in found] == wanted
    assert 30 < sum(map(bool, wanted)) < 150


@pytest.mark.parametrize("block_words", [2_000_000, 20])
def test_benchmark_words_match_a_plain_search(spark, documents, monkeypatch, block_words):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
    items = [(1, words(30, 5)), (2, "Short item here"), (3, None), (3, words(12, 6)), (4, words(30, 5)), (None, words(11, 7))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [*ODD, f"{words(8, 1)} {words(30, 5).upper()} {words(8, 2)}", "a short, ITEM-here and short item here",
             " ".join(words(30, 5).split()[3:13]), " ".join(words(30, 5).split()[3:12]), words(12, 6) * 2, "short item short item here", words(11, 7)]
    report = {r.doc_id: r for r in decontaminate.find_contamination(documents(texts), benchmark).collect()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    phrases = {}
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            phrases.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    for i, text in enumerate(texts):
        w, hit, held = split(text), set(), set()
        for p, of in phrases.items():
            for k in range(len(w) - len(p) + 1):
                if tuple(w[k : k + len(p)]) == p:
                    hit |= set(range(k, k + len(p)))
                    held |= of - {"None"}
        r = report[i]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(w), len(hit), len(held), bool(hit)), text
        assert sum(s.last - s.first + 1 for s in r.spans) == len(hit)
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
    docs = documents(texts)
    clean = decontaminate.clean_documents(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not r.contaminated for r in report.values())
    assert decontaminate.find_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    # Rows are judged by their own text: ids may be missing or stand for several texts.
    mixed = spark.createDataFrame([(None, texts[-1]), (None, "clean"), (1, texts[-1]), (1, "clean"), (1, "clean"), (2, None)], "doc_id long, text string")
    kept = [tuple(r) for r in decontaminate.clean_documents(mixed, benchmark).collect()]
    assert sorted(kept, key=str) == [(1, "clean"), (1, "clean"), (2, None), (None, "clean")]
