"""Properties of the incremental merge over generated change logs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.current_state import incremental_merge, recency_order
from tidemark.operators.upsert import replace_by_key

SCHEMA = "k string, v int, is_deleted boolean, systemmodstamp timestamp, extracted_at timestamp"
BASE = dt.datetime(2026, 1, 1)

# Generated change logs: (key, value, minutes after BASE); stamps are unique
# so the winner per key is unambiguous.
changes = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d", "e"]), st.integers(0, 99), st.integers(0, 10_000)),
    min_size=1, max_size=40, unique_by=lambda t: t[2],
)


def merge(staged, target=None):
    return incremental_merge(
        staged, ["k"], recency_order("systemmodstamp", "extracted_at"),
        ["k", "v", "systemmodstamp", "extracted_at"], target=target,
    )


def frame(spark, rows, loaded):
    return spark.createDataFrame(
        [(k, v, False, BASE + dt.timedelta(minutes=m), loaded) for k, v, m in rows], SCHEMA
    )


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=changes, split=st.floats(0.1, 0.9))
def test_incremental_equals_rebuild_for_in_order_input(spark, log, split):
    ordered = sorted(log, key=lambda t: t[2])
    cut = max(1, int(len(ordered) * split))
    first, second = ordered[:cut], ordered[cut:]
    load1, load2 = BASE + dt.timedelta(days=30), BASE + dt.timedelta(days=31)
    t1 = merge(frame(spark, first, load1))
    both = frame(spark, first, load1).unionByName(frame(spark, second, load2))
    incremental = merge(both, t1)
    rebuild = merge(both)
    assert as_set(incremental) == as_set(rebuild)
    keys = [r["k"] for r in incremental.collect()]
    assert len(keys) == len(set(keys))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=changes)
def test_replaying_a_batch_changes_nothing(spark, log):
    target = spark.createDataFrame([(k, v) for k, v, _ in log[: len(log) // 2]], "k string, v int")
    batch = spark.createDataFrame([(k, v) for k, v, _ in log[len(log) // 2 :]], "k string, v int")
    once = replace_by_key(target, batch, ["k"])
    twice = replace_by_key(once, batch, ["k"])
    assert as_set(once) == as_set(twice)
