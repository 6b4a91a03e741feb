"""Vector codes, the dataset manifest and repeated passages against plain versions of the same rules.

All rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle, queries, repeated_text, vector_codes


def coded_plainly(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in vectors)
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    books = [[cut(v, p) for _, v in kept[:entries]] for p in range(parts)]
    best = lambda v, p: min(range(len(books[p])), key=lambda e: (far(cut(v, p), books[p][e]), e))
    for _ in range(rounds):
        for p in range(parts):
            own = {}
            for _, v in kept:
                own.setdefault(best(v, p), []).append(cut(v, p))
            for e, members in own.items():
                books[p][e] = [sum(xs) // len(members) for xs in zip(*members, strict=True)]
    codes = [[best(v, p) for p in range(parts)] for _, v in kept]
    errors = [sum(far(cut(v, p), books[p][c[p]]) for p in range(parts)) for (_, v), c in zip(kept, codes, strict=True)]
    return {i: (bytes(c).hex(), e) for (i, _), c, e in zip(kept, codes, errors, strict=True)}, books


def test_vector_codes_equal_plain_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_VECTORS", 17)
    draw = random.Random(3)
    vectors = [(i, [draw.choice([0.0, 0.5, -0.25, draw.gauss(0, 1)]) for _ in range(8)]) for i in range(120)]
    vectors += [(200 + i, v) for i, v in vectors[:20]]  # repeated vectors and so ties
    odd = [(300, None), (301, [None] + [0.0] * 7), (302, [math.nan] * 8), (303, [math.inf] + [0.0] * 7)]
    rows = [(i, v, i % 3 or None, "x") for i, v in vectors + odd]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, places string").repartition(5)
    expected, books = coded_plainly(vectors, parts=4, entries=10, rounds=4)
    coded, codebooks = vector_codes.compress_vectors(frame, entries=10)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == expected
    assert codebooks.tolist() == books


def test_vector_codes_of_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5] * 4, 1), (2, [0.25] * 4, None)], "vec_id long, embedding array<float>, label int")
    coded, codebooks = vector_codes.compress_vectors(frame)
    assert codebooks.shape == (4, 2, 1) and {r.vec_id: r.error for r in coded.collect()} == {1: 0, 2: 0}
    coded, _ = vector_codes.compress_vectors(frame.limit(0))
    assert coded.count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(frame, parts=3)


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def proved_plainly(rows):
    """Root, and for every id its leaf, subroot and joined siblings from the leaf up."""
    leaf = {i: digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, s, t)]) for i, s, t in rows}

    def tree(nodes):
        """Root of a list of digests, and what lies beside the way of each."""
        beside, own = [""] * len(nodes), [[k] for k in range(len(nodes))]
        while len(nodes) > 1:
            runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
            for run in runs:
                for k in run:
                    for member in own[k]:
                        beside[member] += "".join(nodes[other] for other in run if other != k)
            own = [[member for k in run for member in own[k]] for run in runs]
            nodes = [digest(*[nodes[k] for k in run]) for run in runs]
        return nodes[0], beside

    sources = sorted({s for _, s, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted(i for i, s, _ in rows if s == source) for source in sources]
    subroots = [tree([leaf[i] for i in ids]) for ids in members]
    root, above = tree([subroot for subroot, _ in subroots])
    return root, {
        i: (leaf[i], subroot, digest(beside[k] + above[n]))
        for n, (ids, (subroot, beside)) in enumerate(zip(members, subroots, strict=True))
        for k, i in enumerate(ids)
    }


@pytest.mark.parametrize("sources", [1, 3, 40])
def test_manifest_proofs_equal_a_plain_tree(spark, sources):
    draw = random.Random(sources)
    names = [None, "", "é", "Z", "a"] + [f"s{k}" for k in range(35)]
    rows = [(i, names[int(draw.random() ** 3 * sources)], draw.choice([None, "", f"Text é {i}"])) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(6)
    leaves = frame.withColumn("leaf", merkle.row_digest(*[F.col(c) for c in frame.columns]))
    manifest = merkle.build_manifest(leaves)
    root, expected = proved_plainly(rows)
    assert manifest.root == root
    proved = merkle.proofs(manifest).select(
        "*", merkle.proof_digest(F.col("siblings")).alias("proof"), merkle.folded(F.col("leaf"), F.col("siblings")).alias("folded"),
        merkle.folded(F.sha2("leaf", 256), F.col("siblings")).alias("forged"),
    ).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.proof) for r in proved} == expected and len(proved) == len(rows)
    assert {r.folded for r in proved} == {root} and root not in {r.forged for r in proved}


def test_manifest_of_one_row_and_of_none(spark):
    leaves = spark.createDataFrame([(1, "a", "00")], "doc_id long, source string, leaf string")
    manifest = merkle.build_manifest(leaves)
    assert manifest.root == "00" and merkle.proofs(manifest).first().siblings == []
    empty = merkle.build_manifest(leaves.limit(0))
    assert empty.root is None and merkle.proofs(empty).count() == 0
    repeated = merkle.build_manifest(leaves.union(leaves))
    assert merkle.proofs(repeated).count() == 2 and repeated.root == digest("0000")


def cleaned_plainly(texts, size):
    words = {i: [w for w in repeated_text_split(t)] for i, t in texts}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k : k + size]), i)
    out = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - size + 1) if first[tuple(own[k : k + size])] < i for j in range(size)}
        out[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return out


def repeated_text_split(text):
    for blank in "\t\n\v\f\r":
        text = (text or "").replace(blank, " ")
    return [w for w in text.split(" ") if w]


@pytest.mark.parametrize("size", [3, 13, 40])
def test_repeated_passages_equal_plain_search(spark, monkeypatch, size):
    monkeypatch.setattr(repeated_text, "GROUP_BYTES", 5_000)
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", 20_000)
    draw = random.Random(size)
    passages = [[f"é{draw.randrange(400)}" for _ in range(n)] for n in (12, 13, 14, 26, 39, 40, 41, 90)]
    texts = []
    for i in range(150):
        words = [f"w{draw.randrange(3_000)}" for _ in range(draw.randrange(0, 60))]
        for passage in draw.sample(passages, 2):
            at = draw.randrange(len(words) + 1)
            words[at:at] = passage
        texts.append((i * 7 % 150, draw.choice([" ", "\n", " \t "]).join(words)))
    texts += [(200, None), (201, ""), (202, " \n "), (203, texts[0][1]), (204, texts[0][1]), (205, " " + texts[1][1] + "  "),
              (206, "long " * 20_000), (207, "again " * 30 + "long " * 20_000)]
    frame = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, part int").repartition(4)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeated_text.without_repeats(frame, size).collect()}
    assert found == cleaned_plainly(texts, size)
    assert repeated_text.without_repeats(frame.limit(0), size).count() == 0


def test_queries_cover_every_odd_row(spark, odd):
    documents, vectors = (spark.read.parquet(f"{odd}/{name}.parquet").count() for name in ("documents", "embeddings"))
    assert queries.texts_without_repeats(spark, odd).count() == documents
    proved = queries.manifest_proofs(spark, odd)
    assert proved.count() == documents and proved.where("not verified").count() > 0
    assert 0 < queries.vector_code_errors(spark, odd).count() <= vectors
