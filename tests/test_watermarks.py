"""High-water marks, the overlap bound and the refresh gate."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import watermarks as wm
from tidemark.sources import exports

UTC = dt.timezone.utc


def t(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_next_watermark_rules():
    now = t(2026, 2, 26, 13, 0)
    assert wm.next_watermark(None, None, now) == now
    assert wm.next_watermark(None, t(2026, 2, 25, 13, 0), now) == t(2026, 2, 25, 13, 0)
    assert wm.next_watermark(t(2026, 2, 26, 13, 20), t(2026, 2, 26, 12, 0), now) == t(2026, 2, 26, 13, 20)
    # The mark can move backwards unless asked not to.
    assert wm.next_watermark(t(2026, 2, 26, 11, 55), t(2026, 2, 26, 12, 0), now) == t(2026, 2, 26, 11, 55)
    assert wm.next_watermark(t(2026, 2, 26, 11, 55), t(2026, 2, 26, 12, 0), now, monotonic=True) == t(2026, 2, 26, 12, 0)


def test_batch_max_from_stamps(spark):
    df = spark.createDataFrame(
        [("2026-02-26T13:10:00.000+0000",), ("2026-02-26T13:20:00.000+0000",)], "SystemModstamp string"
    )
    from tidemark.sources.contracts import OPPORTUNITY

    got = df.agg(F.max(exports.stamp_instant(OPPORTUNITY))).first()[0]
    assert got == dt.datetime(2026, 2, 26, 13, 20)


def test_overlap_bound_floors_to_seconds(spark):
    bound = exports.overlap_bound(t(2026, 2, 26, 12, 0, 0, 900000))
    assert bound == t(2026, 2, 26, 11, 50, 0)
    df = spark.createDataFrame(
        [("2026-02-26T11:50:00.000+0000",), ("2026-02-26T11:50:00.500+0000",)], "SystemModstamp string"
    )
    from tidemark.sources.contracts import OPPORTUNITY

    kept = exports.incremental_scan(df, exports.stamp_instant(OPPORTUNITY), bound).collect()
    assert [r[0] for r in kept] == ["2026-02-26T11:50:00.500+0000"]
    assert exports.incremental_scan(df, exports.stamp_instant(OPPORTUNITY), None).count() == 2


@pytest.mark.parametrize(
    "latest, stored, expected",
    [
        (None, None, False),
        (t(2026, 2, 26, 12, 0), None, True),
        (t(2026, 2, 26, 12, 0), t(2026, 2, 26, 11, 0), True),
        (t(2026, 2, 26, 11, 0), t(2026, 2, 26, 12, 0), False),
        (t(2026, 2, 26, 12, 0), t(2026, 2, 26, 12, 0), False),
    ],
)
def test_gate(spark, latest, stored, expected):
    marker = spark.createDataFrame([(latest,)], "latest_raw_marker timestamp")
    state = spark.createDataFrame([("p", stored, t(2026, 1, 1))], wm.MARKER_SCHEMA)
    row = wm.freshness_gate(marker, state, "p").first()
    assert row["should_run"] is expected


def test_gate_without_state_row(spark):
    marker = spark.createDataFrame([(t(2026, 2, 26, 12, 0),)], "latest_raw_marker timestamp")
    state = spark.createDataFrame([], wm.MARKER_SCHEMA)
    row = wm.freshness_gate(marker, state, "p").first()
    assert row["stored_marker"] is None and row["should_run"] is True


def test_latest_raw_marker_over_empty_tables(spark):
    empty = spark.createDataFrame([], "extracted_at timestamp")
    assert wm.latest_raw_marker(empty, empty).first()[0] is None


def test_record_marker(spark):
    state = spark.createDataFrame([("p", None, t(2026, 1, 1)), ("q", None, t(2026, 1, 1))], wm.MARKER_SCHEMA)
    assert wm.record_marker(state, "p", None, t(2026, 2, 1)).count() == 2
    rows = {r["pipeline_name"]: r for r in wm.record_marker(state, "p", t(2026, 1, 31), t(2026, 2, 1)).collect()}
    assert rows["p"]["last_raw_marker"] == dt.datetime(2026, 1, 31)
    assert rows["q"]["last_raw_marker"] is None
    inserted = wm.record_marker(state, "new", t(2026, 1, 31), t(2026, 2, 1))
    assert inserted.count() == 3
