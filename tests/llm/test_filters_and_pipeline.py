"""Filters that drop documents, against plain versions, and the whole chain over small tables.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import contamination, exact_dedup, near_duplicates, shared, toxicity
from tidemark.llm.text import texts_of


def test_one_row_of_each_text_stays_however_rows_arrive(spark):
    rows = spark.range(4_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 50).alias("text"), F.rand(1).alias("x"))
    labels = spark.range(4_000).select(F.col("id").alias("doc_id"), F.rand(2).alias("y"))
    for documents in (rows.repartition(7), rows.join(labels, "doc_id"), rows.union(rows).repartition(5)):
        kept = exact_dedup.without_exact_duplicates(documents).select("doc_id", "text").collect()
        assert sorted(r.doc_id for r in kept) == list(range(50))


@pytest.mark.parametrize("sentence", ["she said he is not an idiot", "he is not an idiot", "they claim we will not kill you"])
def test_negation_counts_inside_reported_speech(sentence):
    tags = [toxicity.TAG_OF.get(word, "other") for word in sentence.split()]
    plain = [tag for tag in tags if tag != "negation"]
    assert toxicity.clause_weight(tags) < toxicity.clause_weight(plain)


def test_composed_grammar_equals_its_parts_in_turn():
    draw = random.Random(4)
    for _ in range(500):
        tags, total = draw.choices(toxicity.TAGS, k=draw.randrange(1, 9)), 0.0
        expected = toxicity.clause_weight(tags)
        for part in (toxicity.REPORTED, toxicity.NEGATED, toxicity.AIMED):
            state, out = part.start, []
            for tag in tags:
                state, tag, weight = part.step(state, tag)
                out.append(tag)
                total += weight
            tags = out
        assert total == pytest.approx(expected)


def fewest_edits(item, words):
    """Fewest word edits between an item and any stretch of a text."""
    row = [0] * (len(words) + 1)
    for i, wanted in enumerate(item, 1):
        before, row = row, [i]
        for j, word in enumerate(words):
            row.append(min(row[j] + 1, before[j + 1] + 1, before[j] + (word != wanted)))
    return min(row)


def test_found_items_equal_plain_edit_distance():
    draw = random.Random(9)
    items = [[f"t{draw.randrange(60)}" for _ in range(n)] for n in (1, 2, 3, 4, 5, 8, 15, 30, 30) for _ in range(3)]
    texts = []
    for _ in range(120):
        item = list(draw.choice(items))
        for _ in range(draw.randrange(0, 1 + len(item) // 4)):
            item[draw.randrange(len(item))] = "other"
        texts.append([f"u{draw.randrange(60)}" for _ in range(9)] + item + [f"v{draw.randrange(60)}" for _ in range(9)])
    index = contamination.ItemIndex.build(np.arange(len(items)), pa.array([" ".join(i) for i in items]))
    found = {(t, i): edits for t, i, _, edits, *_ in contamination.find_items(texts_of(pa.array([" ".join(t) for t in texts])), index)}
    edits = {(t, i): fewest_edits(item, text) for t, text in enumerate(texts) for i, item in enumerate(items)}
    expected = {pair: e for pair, e in edits.items() if e <= 0.2 * len(items[pair[1]]) + 1e-9}
    assert set(found) <= set(expected) and len(found) >= 0.99 * len(expected)
    assert {pair: expected[pair] for pair in found} == found


def test_a_long_text_of_one_word_is_searched_whole():
    index = contamination.ItemIndex.build(np.arange(2), pa.array(["again " * 30, "again again"]))
    found = contamination.find_items(texts_of(pa.array(["again " * 200_000, "once again"])), index)
    assert sorted((t, i, e) for t, i, _, e, *_ in found) == [(0, 0, 0), (0, 1, 0)]


def test_filters_keep_clean_documents_and_their_columns(spark):
    draw = random.Random(6)
    text = lambda n: " ".join(f"w{draw.randrange(5_000)}" for _ in range(n))
    item, long = text(30), text(50_000)
    rows = [(1, f"{text(40)} {item} {text(40)}"), (2, text(80)), (3, None), (4, ""), (5, long), (6, long + " end"), (7, text(80))]
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, class_id string")
    benchmark = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    for kept, expected in (
        (contamination.without_contaminated(documents, benchmark), [2, 3, 4, 5, 6, 7]),
        (contamination.without_contaminated(documents, benchmark.limit(0)), [1, 2, 3, 4, 5, 6, 7]),
        (near_duplicates.without_near_duplicates(documents), [1, 2, 3, 5, 7]),
    ):
        assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == expected


def test_texts_that_resemble_no_other_stay_in_place(spark, monkeypatch):
    plans, stored, limit = {}, shared.stored, "spark.sql.autoBroadcastJoinThreshold"

    def noting(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, purpose)

    monkeypatch.setattr(shared, "stored", noting)
    rows = [(i, " ".join(f"w{i * 40 + k}" for k in range(40))) for i in range(9)]
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as with more ids than Spark sends to every task by itself
    try:
        found = near_duplicates.near_duplicates(spark.createDataFrame([*rows, (9, rows[0][1] + " end")], "doc_id long, text string"))
        assert sorted((r.doc_id, r.class_id) for r in found.collect()) == [(i, i % 9) for i in range(10)]
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plans["bodies"] and "SortMergeJoin" not in plans["bodies"]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_the_pipeline_packs_what_every_stage_kept(spark, request, folder):
    data = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{data}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data)
        assert kept.columns == docs.columns and kept.join(docs, "doc_id", "left_anti").isEmpty()
        docs = kept.checkpoint()
    packed = corpus_pipeline.run(spark, data)
    assert sorted(r[0] for r in packed.select("doc_id").distinct().collect()) == sorted(r[0] for r in docs.select("doc_id").collect())
    assert 0 < docs.count() < before
