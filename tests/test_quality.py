"""Check semantics at their boundaries."""

from __future__ import annotations

import datetime as dt

from tidemark.operators import quality as q
from tidemark.operators.snapshot import upsert_snapshot_day

UTC = dt.timezone.utc


def pairs(spark, raw, typed):
    return spark.createDataFrame(list(zip(raw, typed)), "raw_value string, typed_value int")


def test_cast_failure_threshold_is_exact(spark):
    good = ["1"] * 95
    five_bad = pairs(spark, good + ["x"] * 5, [1] * 95 + [None] * 5)
    six_bad = pairs(spark, good[:94] + ["x"] * 6, [1] * 94 + [None] * 6)
    nothing = pairs(spark, ["", None], [None, None])
    assert q.check_cast_failure(five_bad, "raw_value", "typed_value").count() == 0
    assert q.check_cast_failure(six_bad, "raw_value", "typed_value").count() == 1
    assert q.check_cast_failure(nothing, "raw_value", "typed_value").count() == 0
    assert q.cast_failure(nothing, "raw_value", "typed_value").first()["failure_ratio"] == 0.0


def test_freshness(spark):
    now = dt.datetime(2026, 2, 22, tzinfo=UTC)
    empty = spark.createDataFrame([], "extracted_at timestamp")
    exactly = spark.createDataFrame([(now - dt.timedelta(days=7),)], "extracted_at timestamp")
    older = spark.createDataFrame([(now - dt.timedelta(days=7, seconds=1),)], "extracted_at timestamp")
    assert q.check_freshness(empty, "extracted_at", now, dt.timedelta(days=7)).count() == 1
    assert q.check_freshness(exactly, "extracted_at", now, dt.timedelta(days=7)).count() == 0
    assert q.check_freshness(older, "extracted_at", now, dt.timedelta(days=7)).count() == 1


def test_unique_ignores_nulls_but_grain_groups_them(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), ("a", 1), ("a", 1), ("b", 1)], "k string, d int")
    assert [r["value"] for r in q.check_unique(df, "k").collect()] == ["a"]
    assert q.check_grain(df, ["k", "d"]).count() == 2


def test_relationships_and_accepted_values(spark):
    child = spark.createDataFrame([("o1", None), ("o2", "A"), ("o3", "a")], "opportunity_id string, account_id string")
    parent = spark.createDataFrame([("A",)], "account_id string")
    bad = q.check_relationships(child, "account_id", parent, "account_id").collect()
    assert [r["opportunity_id"] for r in bad] == ["o3"]
    values = spark.createDataFrame([("Other",), ("other",), ("other",), (None,), ("Other ",)], "t string")
    got = {r["value"]: r["n_records"] for r in q.check_accepted_values(values, "t", ["Other"]).collect()}
    assert got == {"other": 2, "Other ": 1}


def test_non_negative_and_volume(spark):
    df = spark.createDataFrame([("a", -1.0), ("b", 0.0), ("c", None)], "id string, amount double")
    assert [r["id"] for r in q.check_non_negative(df, "amount").collect()] == ["a"]
    daily = spark.createDataFrame([("2026-01-01", 3)], "d string, n long")
    assert q.check_daily_volume(daily, "n").count() == 0


def test_same_day_rerun_keeps_keys_that_left(spark):
    schema = "opportunity_id string, snapshot_date date, amount int"
    day = dt.date(2026, 2, 13)
    stored = spark.createDataFrame([("A", day, 1), ("B", day, 2), ("A", day, 9)], schema)
    rerun = spark.createDataFrame([("A", day, 5)], schema)
    got = sorted(tuple(r) for r in upsert_snapshot_day(stored, rerun, ["opportunity_id", "snapshot_date"]).collect())
    assert got == [("A", day, 5), ("B", day, 2)]


def test_report_selects_checks_by_tag(spark, sf0001):
    from tidemark.plans import checks, reports

    w = reports.warehouse(spark, sf0001)
    now = dt.datetime(2026, 2, 22, tzinfo=UTC)
    warn = checks.quality_report(w, now, tags=["warn"]).collect()
    assert {r["check_name"] for r in warn} == {"raw_freshness", "revenue_cast_failure", "stage_drift"} and len(warn) == 3
    fct = checks.quality_report(w, now, tags=["fct_opportunities"]).collect()
    assert {r["model"] for r in fct} == {"fct_opportunities"} and len(fct) == 6
    assert checks.quality_report(w, now, tags=["no such tag"]).count() == 0
