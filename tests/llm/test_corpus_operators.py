"""Corpus operators against brute force, exact round trips and held-out labels.

All texts are made up for the tests.  ``ODD`` has what tables may hold: NULL
and empty texts, white space alone, repeated texts, a very long text.
"""

from __future__ import annotations

import io
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import (
    contamination, encoding, exact_dedup, language_model, near_duplicates, packing, personal_data, quality, queries,
    shared, token_files, toxicity, warc,
)  # isort: skip
from tidemark.llm.text import texts_of, words_of

ODD = [
    (1, "a b  c\nd e"), (2, None), (3, ""), (4, "a b c d e"), (5, "  \t "), (6, "a  b c d e "), (7, "é 日本 x\n\n y"),
    (8, "word " * 30_000), (9, "a b c d e"),
]


@pytest.fixture()
def odd_documents(spark):
    """Odd rows with further columns, some named like those the operators use."""
    rows = [(i, t, "x", 7) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, hash string, size int")


@pytest.fixture()
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_file()


def test_exact_duplicates_keep_the_smallest_id(odd_documents, no_documents):
    found = {r.document.doc_id: r for r in exact_dedup.exact_duplicates(odd_documents).collect()}
    assert {i: r.keep_id for i, r in found.items()} == {1: 1, 2: 2, 3: 2, 4: 1, 5: 5, 6: 6, 7: 7, 8: 8, 9: 1}
    assert found[9].group_size == 3 and found[2].group_size == 2
    assert exact_dedup.without_exact_duplicates(odd_documents).columns == odd_documents.columns
    assert exact_dedup.exact_duplicates(no_documents).count() == 0
    repeated = odd_documents.union(odd_documents)
    assert exact_dedup.without_exact_duplicates(repeated).count() == 6


def test_colliding_hashes_are_told_apart_by_their_bytes(odd_documents):
    from pyspark.sql import functions as F

    clash = exact_dedup.exact_duplicates(odd_documents, digest=lambda c: F.substring(F.md5(c), 1, 0))
    plain = exact_dedup.exact_duplicates(odd_documents)
    pick = lambda df: sorted((r.document.doc_id, r.keep_id, r.group_size) for r in df.collect())
    assert pick(clash) == pick(plain)


def test_encoding_equals_the_tokenizer(tokenizer_file):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_file)
    texts = ["", " a  b   c ", "a \n b\t c  \nfoo", "don't  stop 's!", None, "a \x1c b", "x́ y .. !!", "日本 語 1 23", " "]
    ids, offsets = encoding.encode_texts(pa.array(texts), tokenizer_file)
    for i, text in enumerate(texts):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids + [0]


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1000, np.uint64).astype(np.uint32)
    assert (token_files.unpack(token_files.pack(ids, bits), bits, len(ids)) == ids).all()


def test_token_files_and_packing_hold_every_id_once(spark, odd_documents, no_documents, tokenizer_file):
    files = token_files.write_token_files(odd_documents, shared.new_folder(spark, "test"), tokenizer_file)
    stored = {r.doc_id: r for r in token_files.read_token_files(spark, files).collect()}
    begin = 0
    for doc_id, text in ODD:
        ids = encoding.encode_texts(pa.array([text], pa.string()), tokenizer_file).ids
        assert (stored[doc_id].start, stored[doc_id].ids_crc32) == (begin, zlib.crc32(ids.tobytes()))
        begin += len(ids)
    pieces = packing.pack_documents(odd_documents, tokenizer_file, size=64).collect()
    for doc_id, _ in ODD:
        own = b"".join(p.ids for p in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start))
        assert zlib.crc32(own) == stored[doc_id].ids_crc32
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert all(n == 64 for s, n in filled.items() if s < max(filled))
    assert packing.pack_documents(no_documents, tokenizer_file).count() == 0


def test_archives_come_back_record_by_record(spark):
    long = "<p>" + "é" * 200
    pages = [(3, "http://a.example/ü", long), (1, None, long), (2, "u", None), (4, "v", "short"), (5, "w", "short")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archived_pages(spark, frame).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: None, 2: None, 3: 1, 4: None, 5: None}
    assert found[3].payload_bytes == len(long.encode()) and found[3].payload_digest == found[1].payload_digest
    assert warc.archived_pages(spark, frame.limit(0)).count() == 0
    packed = zlib.compressobj(wbits=31)
    data = packed.compress(b"x" * 20_000_000) + packed.flush()
    assert sum(map(len, warc.inflated(io.BytesIO(data * 2)))) == 40_000_000


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 3])
def test_near_duplicates_equal_brute_force(spark, no_documents, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    draw, texts = random.Random(5), []
    for _ in range(25):
        words = [f"w{draw.randrange(500)}" for _ in range(draw.randrange(3, 200))]
        for _ in range(draw.randrange(1, 5)):
            copy = list(words)
            for _ in range(draw.randrange(0, 4)):
                copy[draw.randrange(len(copy))] = "other"
            texts.append(" ".join(copy))
    passage = " ".join(f"p{i}" for i in range(60))  # in many texts, whose other words differ
    texts += [f"{passage} " + " ".join(f"q{draw.randrange(500)}" for _ in range(draw.randrange(4, 16))) for _ in range(25)]
    texts += [None, "", " ", "two words", "two words"]

    def bag(text):
        words = (text or "").split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()

    bags, root = [bag(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            either = sum((bags[a] | bags[b]).values())
            if (texts[a] or "") == (texts[b] or "") or either and sum((bags[a] & bags[b]).values()) >= 0.8 * either:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(frame).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(root))
    assert near_duplicates.near_duplicates(no_documents).count() == 0


def test_signatures_estimate_weighted_similarity():
    words = [f"w{i}" for i in range(300)]
    left, right = " ".join(words + words[:100] * 3), " ".join(words[:280] + words[:100])
    pair = texts_of(pa.array([left])), texts_of(pa.array([right]))
    signatures = [near_duplicates.bag_signatures(near_duplicates.bags_of(t), 4000)[0] for t in pair]
    assert abs((signatures[0] == signatures[1]).mean() - near_duplicates.similarities(*pair)[0]) < 0.04


def test_edited_items_are_found_and_clean_documents_are_not(spark, no_documents):
    draw = random.Random(2)
    text = lambda n: [f"t{draw.randrange(3000)}" for _ in range(n)]
    items = [text(30) for _ in range(20)]
    rows = []
    for i, item in enumerate(items):
        edited = [w for j, w in enumerate(item) if j % 9 != i % 9]  # one word in nine is missing
        rows.append((i, " ".join(text(50) + edited + text(50)).upper()))
    rows += [(100 + i, " ".join(text(120))) for i in range(20)] + [(200, None), (201, "")]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(99, None)], "item_id long, text string")
    found = contamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark, at_once=7)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(20)]
    assert contamination.contaminated(no_documents, benchmark).count() == 0


@pytest.mark.parametrize("size", [5, 10, 12, 15, 20, 25, 30, 40, 50])
def test_items_at_the_limit_are_found_at_any_length(size):
    draw, edits = random.Random(size), size // 5
    items = [[f"t{draw.randrange(100_000)}" for _ in range(size)] for _ in range(400)]
    evenly = {(i + 1) * (size + 1) // (edits + 1) - 1 for i in range(edits)}
    texts = [" ".join(["before", *("other" if j in evenly else w for j, w in enumerate(item)), *["after"] * 20]) for item in items]
    index = contamination.ItemIndex.build(np.arange(400), pa.array([" ".join(item) for item in items]))
    found = contamination.find_items(texts_of(pa.array(texts)), index)
    assert sum(text == item for text, item, *_ in found) >= 0.99 * len(items)


def test_plain_personal_data_follows_the_patterns():
    line = "a@b.co x@y ip 10.0.0.1 and 300.1.1.1, 4000 0012 3456 7899 +1 (555) 010-0142 é"
    spans = {(personal_data.KINDS[k], line[s:e]) for k, s, e in personal_data.base_spans(line)}
    assert spans == {("email", "a@b.co"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 010-0142")} | {
        ("card", m) for m in ["4000 0012 3456 7899"] if personal_data.passes_checksum(re.sub(" ", "", m))
    }


def test_tagger_adds_forms_without_a_pattern():
    line = "write sam.lee (at) example.com or call (555) 010-0142 now, version 2.0"
    (found,) = personal_data.added_spans([(line, [])], personal_data.default_tagger())
    assert {line[s:e] for _, s, e in found} == {"sam.lee (at) example.com", "(555) 010-0142"}


def test_lines_with_an_at_sign_in_capitals_are_read():
    lines = ["a line before", "write SAM(AT)EXAMPLE.COM now", "or sam [At] example.com", "that (attic)"]  # made up for the test
    found = [line for *_, line in personal_data._marked_lines(texts_of(pa.array(["\n".join(lines)])))]
    assert found == lines[1:]


def test_byte_model_is_a_distribution():
    lower = language_model.lower_words(texts_of(pa.array(["abra cadabra", "ab abc", None])))
    keys, _ = language_model.grams(*lower)
    levels = [language_model.tally(language_model._low(keys, n)) for n in range(1, language_model.ORDER + 2)]
    trie = language_model.build_trie(levels)
    for key in keys[:8]:
        every = (key & ~np.uint64(255)) | np.arange(256, dtype=np.uint64)
        assert np.exp(language_model.log_probabilities(trie, every)).sum() == pytest.approx(1)


def test_scores_do_not_depend_on_the_size_of_the_trie(spark, monkeypatch):
    monkeypatch.setattr(language_model, "RARE_AT_ONCE", 2000)
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randrange(1, 8)))
    rows = [(i, " ".join(word() for _ in range(60))) for i in range(40)] + [(40, "XYZ 日本 xyz"), (41, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    scores = []
    for most in (language_model.MOST_GRAMS, 3000, 300):
        found = language_model.score_documents(frame, frame["doc_id"] < 20, most).collect()
        scores.append([r.score for r in sorted(found, key=lambda r: r.doc_id)])
    assert scores[1] == pytest.approx(scores[0], rel=1e-9) and scores[2] == pytest.approx(scores[0], rel=1e-9)


def test_grammar_weighs_clauses_not_words():
    weigh = lambda s: toxicity.clause_weight(toxicity.TAG_OF.get(w, "other") for w in s.split())
    assert weigh("you are an idiot") > weigh("what an idiot") > weigh("she said he is an idiot") > 0
    assert weigh("he is not an idiot") < weigh("he is an idiot") and weigh("we will kill you") > weigh("kill the process")


def test_odd_documents_get_scores(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1, 0), (8, 0, 1), (2, None, None)], "doc_id long, quality int, toxic int")
    for documents, n in ((odd_documents, len(ODD)), (no_documents, 0)):
        good = quality.score_quality(documents, quality.fit_quality(documents, labels))
        toxic = toxicity.scored_documents(documents, labels)
        assert [r for df in (good, toxic) for r in df.collect() if not 0 <= r.score <= 1] == []
        assert good.count() == toxic.count() == n
        assert language_model.score_documents(documents, documents["doc_id"] > 3).count() == n
        assert personal_data.find_personal_data(documents).count() == n


def test_held_out_labels(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{data}/labels.parquet")
    for run, label, least in ((queries.quality_scores, "quality", 0.97), (queries.toxicity_scores, "toxic", 0.95)):
        held = run(spark, data).where("held_out").join(labels, "doc_id").toPandas()
        assert (held.predicted == held[label]).mean() > least


def test_words_never_cross_texts():
    texts = texts_of(pa.array(["ab", "cd e", None, " f"]))
    words = words_of(texts)
    assert np.diff(words.first).tolist() == [1, 2, 0, 1]
