"""Corpus operators against short plain versions of the same rules, over random texts made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import crf, exact_dedup, language_model, personal_data, toxicity, warc
from tidemark.llm.text import texts_of

SPACE = r"[\x20\x09-\x0D]+"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_exact_duplicates(spark):
    draw = random.Random(1)
    text = lambda: "".join(draw.choice(["a", "b", "é", " ", "  ", "\t", "\n"]) for _ in range(draw.randrange(5)))
    rows = [(i, draw.choice([None, text(), text(), text()])) for i in range(600)] + [(600, "x" * 300_000), (601, "x" * 300_000)]
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(SPACE, " ", t or "")].append(i)
    expected = {
        i: (min(own), len(own), i == min(own), hashlib.sha256(t.encode()).hexdigest()) for t, own in groups.items() for i in own
    }
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {r.document.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected
    assert len(found) == len(rows)


def test_clause_evidence():
    draw = random.Random(2)
    words = [*toxicity.TAG_OF, "table", "GREEN", "zorkly", "Zorkish", "naïve", "don't", "'"]
    between = [" ", " ", " ", " ", ", ", ". ", "\n", " - ", "|", ' "']
    texts = ["".join(w + draw.choice(between) for w in draw.choices(words, k=draw.randrange(30))) for _ in range(200)]
    texts += ["you idiot, " * 20_000]
    expected = []
    for text in texts:
        weights = []
        for clause in re.split(r'[.!?;:,\n\r|()"]', text.translate(LOWER)):
            tags = [
                toxicity.TAG_OF.get(w, "insult" if w.startswith("zork") else "other") for w in re.findall(r"(?:[a-z']|[^\x00-\x7f])+", clause)
            ]
            weights += [toxicity.clause_weight(tags)] if {"insult", "threat"} & {*tags} else []
        expected.append((sum(weights), sum(w > 0 for w in weights)))
    assert toxicity.evidence(texts_of(pa.array(texts)), ["zork"]) == pytest.approx(np.array(expected))


def test_more_evidence_never_scores_lower(spark):
    scored = spark.createDataFrame([(float(e),) for e in (0, 3, 11, 12, 13, 40, 4_000)], "evidence double")
    curve = [i / 30 for i in range(25)]
    scores = [r.score for r in toxicity.score_toxicity(scored, curve).orderBy("evidence").collect()]
    assert scores == sorted(scores) and len(set(scores)) == len(scores) and scores[-1] <= 1
    assert scores[3] == curve[-1]


def test_plain_forms_of_personal_data(spark):
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]",
    ]
    draw = random.Random(3)
    part = lambda: "".join(draw.choice("0123456789") for _ in range(draw.randrange(1, 5)))
    piece = lambda: draw.choice([part(), part(), part(), ".", ".", " ", "-", "+", "(", ")", "@", "a", "é", "\n", "4000 0000 0000 0002"])
    rows = [(i, "".join(piece() for _ in range(draw.randrange(60)))) for i in range(1_500)] + [(1_500, "a@b.co 10.0.0.1\n" * 10_000)]

    def holds(kind, match):
        digits = re.sub("[^0-9]", "", match)
        if kind == 1:
            return all(int(p) <= 255 for p in match.split("."))
        if kind == 2:
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
        return kind == 0 or 8 <= len(digits) <= 15

    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r.doc_id: [tuple(s) for s in r.base] for r in found.select("doc_id", "base").collect()}
    for i, text in rows:
        assert spans[i] == [(k, *m.span()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if holds(k, m[0])], text[:200]
    assert {k for own in spans.values() for k, *_ in own} == {0, 1, 2, 3}


def test_unigram_scores(spark):
    draw = random.Random(4)
    rows = [(i, draw.choice([None, " ".join(draw.choices(["a", "B", "b", "É", "é", "cd", "e\tf"], k=draw.randrange(9)))])) for i in range(80)]
    tokens = {i: [w for w in re.split(SPACE, (t or "").translate(LOWER)) if w] + [None] for i, t in rows}
    counts = Counter(w for i, own in tokens.items() if i < 30 for w in own)
    total, scale = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for r in language_model.score_documents(frame, frame["doc_id"] < 30).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / scale) for w in own))


def test_archived_payloads(spark):
    draw = random.Random(5)
    bodies = [None, "", "short", *("é" * n for n in (49, 50, 51)), "<p>" * 400_000, *(f"{i}" * 120 for i in range(9))]
    pages = [(i, f"http://a.example/{i}", draw.choice(bodies)) for i in draw.sample(range(1_000), 120)]
    payloads = {i: (html or "").encode() for i, _, html in pages}
    first = {body: min(i for i, other in payloads.items() if other == body) for body in payloads.values()}
    expected = {}
    for i, body in payloads.items():
        again = len(body) >= 100 and first[body] != i
        kind = ("revisit", first[body]) if again else ("response", None)
        expected[i] = (len(body), hashlib.sha256(body).hexdigest(), *kind)
    found = warc.archived_pages(spark, spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == expected


def test_field_marginals_and_best_labels():
    draw = np.random.default_rng(6)
    model = crf.Crf([draw.normal(size=(4, 3)), draw.normal(size=(5, 3))], draw.normal(size=(3, 3)))
    lengths = [1, 5, 3]
    first = np.concatenate([[0], np.cumsum(lengths)])
    features = np.stack([draw.integers(0, 4, first[-1]), draw.integers(0, 5, first[-1])], 1)
    emit = model.emissions(features)
    shares, best = np.zeros_like(emit), []
    for low, n in zip(first, lengths, strict=False):
        weight = {
            labels: math.exp(sum(emit[low + i, k] for i, k in enumerate(labels)) + sum(model.pair[a, b] for a, b in itertools.pairwise(labels)))
            for labels in itertools.product(range(3), repeat=n)
        }
        for labels, w in weight.items():
            shares[range(low, low + n), labels] += w / sum(weight.values())
        best += max(weight, key=weight.get)
    assert crf.marginals(model, features, first) == pytest.approx(shares)
    assert crf.viterbi(model, features, first).tolist() == best
