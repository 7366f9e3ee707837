"""Token counts, quality scores and personal data."""

from __future__ import annotations

import os
import random
import re

import numpy as np
from corpus_texts import words
from tokenizers import Tokenizer

from feedlens.llm import personal_data, quality_model, token_counts

ODD = ["", "it's don't I'LL", "Ünï ΣΑΣ İstanbul ﬁ 你好 🎉🎉", "a\x1cb\x85c", "12 1a2b...", "a" * 300, "<|endoftext|>x<|endoftext|", "é ́"]


def test_token_counts_equal_the_library(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    r = random.Random(1)
    texts = ODD + ["".join(r.choice("abcdeéthinsgor '!?.,-01 \n") for _ in range(r.randrange(200))) for _ in range(300)]
    counted = {row.doc_id: row for row in token_counts.count_tokens(documents([*texts, None]), path, limit=50).collect()}
    wanted = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)] + [0]
    assert [counted[i].n_tokens for i in range(len(wanted))] == wanted
    assert all(row.over_limit == (row.n_tokens > 50) for row in counted.values())
    assert counted[2].n_bytes == len(texts[2].encode())


def test_pairwise_sum_equals_all_pairs():
    rng = np.random.default_rng(1)
    model = quality_model.FactorisationMachine(0.5, rng.normal(size=6), rng.normal(size=(6, 3)))
    x = rng.random((4, 6))
    pairs = [sum(a[i] * a[j] * model.factors[i] @ model.factors[j] for i in range(6) for j in range(i)) for a in x]
    assert np.allclose(model.logits(x), 0.5 + x @ model.weights + pairs)


def test_scores_tell_held_out_texts_apart(spark, documents):
    good = [words(60, i) for i in range(60)]
    bad = [" ".join(f"{w}!!" for w in words(60, i).upper().split()) for i in range(60, 120)]
    docs = documents([*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 3] + [(0, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_model.score_documents(docs, quality_model.train(docs, labels)).collect()}
    assert len(scores) == 122 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.3) == (i < 60) for i in range(0, 120, 3))


def test_patterns_match_their_plain_form():
    plain = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    r = random.Random(2)
    for _ in range(3000):
        text = "".join(r.choice("ab1.@-+ 2%") for _ in range(60))
        spans = [(m.start(), k, m.end()) for k, p in enumerate(plain) for m in re.finditer(p, text)
                 if k == 0 or all(int(x) <= 255 for x in m[0].split("."))]
        assert [s for s in personal_data.pattern_spans(text) if s[1] < 2] == sorted(spans), text


def test_personal_data_spans(documents):
    # Invented numbers, addresses and keys.
    texts = [
        "é write a.b@example.org, 4111 1111 1111 1111 or +49 30 5550 1234.",
        "4111 1111 1111 1112 at 300.1.1.1",
        'token = "4e1243bd22c66e76c2ba9eddc1f91394e57f9f83" ok',
        None,
        words(400, 3),
    ]
    tagger = personal_data.train_tagger(personal_data.labelled_examples())
    rows = {r.doc_id: r for r in personal_data.find_personal_data(documents(texts), tagger).collect()}
    assert rows[0].spans == "email:8:23,card:25:44,phone:48:64"
    assert (rows[0].n_email, rows[0].n_card, rows[0].n_phone, rows[0].n_ip) == (1, 1, 1, 0)
    assert rows[1].n_card == rows[1].n_ip == 0
    assert rows[2].spans == "secret:9:49" and rows[3].spans == rows[4].spans == ""


def test_best_path_equals_trying_every_path():
    rng = np.random.default_rng(3)
    n = len(personal_data.STATES)
    tagger = personal_data.ShapeTagger(rng.normal(size=(personal_data.SHAPES, n)), rng.normal(size=(n, n)))
    lengths = np.array([3, 1, 4])
    shapes = rng.integers(0, personal_data.SHAPES, lengths.sum())
    states = tagger.decode(shapes, np.cumsum(lengths) - lengths, lengths)
    for end, length in zip(np.cumsum(lengths), lengths):
        part, best = shapes[end - length : end], None
        for path in np.ndindex(*(n,) * length):
            value = sum(tagger.emission[s, p] for s, p in zip(part, path)) + sum(tagger.step[a, b] for a, b in zip(path, path[1:]))
            best = max(best or (value, path), (value, path))
        assert tuple(states[end - length : end]) == best[1]
