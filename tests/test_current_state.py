"""Upserts, ranking, soft deletes and the incremental merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators.current_state import (
    incremental_merge,
    latest_per_key,
    recency_order,
    sync_columns,
)
from tidemark.operators.upsert import replace_by_key
from tidemark.plans import models

SCHEMA = "k string, v string, is_deleted boolean, systemmodstamp timestamp, extracted_at timestamp"


def ts(h, m=0):
    return dt.datetime(2026, 2, 26, h, m)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def merge(staged, target=None, **kw):
    return incremental_merge(
        staged, ["k"], recency_order("systemmodstamp", "extracted_at", ["v"]),
        ["k", "v", "systemmodstamp", "extracted_at"], target=target, **kw,
    )


def test_batch_replaces_whatever_its_stamp(spark):
    target = spark.createDataFrame([("A", "new", ts(12))], "k string, v string, t timestamp")
    batch = spark.createDataFrame([("A", "old", ts(11, 55))], "k string, v string, t timestamp")
    assert rows(replace_by_key(target, batch, ["k"]), "k", "v") == [("A", "old")]


def test_batch_duplicates_and_null_keys_are_kept(spark):
    target = spark.createDataFrame([(None, "t"), ("B", "t")], "k string, v string")
    batch = spark.createDataFrame([("A", "1"), ("A", "2"), (None, "b")], "k string, v string")
    out = replace_by_key(target, batch, ["k"])
    assert rows(out, "k", "v") == sorted([(None, "t"), ("B", "t"), ("A", "1"), ("A", "2"), (None, "b")], key=str)
    # Replaying the same batch changes no keyed row; NULL-keyed rows never
    # match, so the replayed one is added again.
    again = replace_by_key(out, batch, ["k"], batch_key_count=1)
    keyed = [r for r in rows(again, "k", "v") if r[0] is not None]
    assert keyed == [r for r in rows(out, "k", "v") if r[0] is not None]
    assert [r for r in rows(again, "k", "v") if r[0] is None] == [(None, "b"), (None, "b"), (None, "t")]


def test_deleted_newest_version_resurrects_older(spark):
    staged = spark.createDataFrame(
        [("A", "live", False, ts(10), ts(13)), ("A", "gone", True, ts(11), ts(13))], SCHEMA
    )
    assert rows(merge(staged), "k", "v") == [("A", "live")]
    assert merge(staged, propagate_deletes=True).count() == 0


def test_null_load_time_wins_a_stamp_tie(spark):
    staged = spark.createDataFrame(
        [("A", "loaded", False, ts(10), ts(13)), ("A", "legacy", None, ts(10), None)], SCHEMA
    )
    assert rows(merge(staged), "k", "v") == [("A", "legacy")]


def test_null_stamp_ranks_last_and_rank_is_one(spark):
    staged = spark.createDataFrame(
        [("A", "nostamp", False, None, ts(14)), ("A", "stamped", False, ts(9), ts(13))], SCHEMA
    )
    out = merge(staged)
    assert rows(out, "k", "v", "row_priority") == [("A", "stamped", 1)]


def test_incremental_cutoff_and_kept_keys(spark):
    target = merge(spark.createDataFrame([("T", "t", False, ts(12), ts(12)), ("A", "a0", False, ts(9), ts(9))], SCHEMA))
    staged = spark.createDataFrame(
        [("N1", "late", False, ts(11, 55), ts(13)), ("N2", "on time", False, ts(12), ts(13)),
         ("N3", "nostamp", False, None, ts(13)), ("A", "deleted", True, ts(12, 30), ts(13))],
        SCHEMA,
    )
    out = merge(staged, target)
    assert rows(out, "k", "v") == [("A", "a0"), ("N2", "on time"), ("T", "t")]
    # A lookback lets the late version land.
    assert ("N1", "late") in rows(merge(staged, target, lookback=dt.timedelta(minutes=10)), "k", "v")
    # Propagating deletes removes A from the target as well.
    assert ("A", "a0") not in rows(merge(staged, target, propagate_deletes=True), "k", "v")


def test_two_builds_keep_the_same_of_tied_rows(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_opportunities.parquet").withColumn("extracted_at", F.lit(ts(2)))
    raw = raw.withColumn("SystemModstamp", F.lit("2026-02-13T02:00:00Z"))  # all versions of a key tie
    builds = [models.current_opportunities(models.stg_opportunities(df)) for df in (raw, raw.repartition(5).orderBy(F.rand(3)))]
    assert builds[0].exceptAll(builds[1]).isEmpty() and builds[0].count() == builds[1].count() < raw.count()


def test_sync_columns(spark):
    target = spark.createDataFrame([("A", 1, "x")], "k string, n int, dropped string")
    delta = spark.createDataFrame([("B", 2, "new")], "k string, n long, added string")
    out = sync_columns(target, delta)
    assert out.schema == delta.schema
    assert out.first()["added"] is None


def test_top_one_is_partial_before_shuffle(spark):
    staged = spark.createDataFrame([("A", "x", False, ts(1), ts(1))], SCHEMA)
    plan = latest_per_key(staged, ["k"], recency_order("systemmodstamp", "extracted_at"))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "WindowGroupLimit" in text

