"""Physical plans: no Python in the hot path, pruned scans, pushed filters."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tidemark.plans import models, reports
from tidemark.sources.tables import load

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def formatted(df) -> str:
    jvm = df.sparkSession._jvm
    return df._jdf.queryExecution().explainString(jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.mark.parametrize(
    "name",
    [
        "open_amount_by_industry", "sales_kpis", "top_accounts_open_amount", "quality_report", "biggest_movers",
        "open_amount_trend", "fct_opportunities", "staged_accounts", "account_coverage", "deal_size_quantiles",
    ],
)
def test_no_python_in_plans(spark, sf0001, name):
    plan = formatted(getattr(reports, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_flagship_reads_only_needed_columns(spark, sf0001):
    plan = formatted(reports.open_amount_by_industry(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    opp = [s for s in schemas if "Amount" in s]
    assert opp and all("NextStep" not in s and "Name:" not in s for s in opp)
    assert all(len(s.split(",")) <= 8 for s in schemas)


def test_load_time_cutoff_is_pushed_to_the_scan(spark, sf0001):
    raw = load(spark, sf0001, "raw_opportunities")
    cut = models.raw_loaded_by(raw, dt.datetime(2026, 2, 7, 3, 0, tzinfo=dt.timezone.utc))
    plan = formatted(cut.select("Id"))
    assert re.search(r"PushedFilters: \[.*extracted_at.*\]", plan)


def test_snapshot_day_is_partition_pruned(spark, scratch, sf0001):
    from tidemark.plans import jobs
    from tidemark.sources.store import TableStore

    store = TableStore(spark, scratch, base_dir=sf0001)
    jobs.seed_history(store, load(spark, sf0001, "opportunity_snapshots"))
    day = store.read_partitioned(jobs.HISTORY, jobs.history_schema()).where(F.col("snapshot_date") == dt.date(2026, 2, 13))
    plan = formatted(day)
    assert re.search(r"PartitionFilters: \[.*snapshot_date.*\]", plan)


def test_counted_batch_keys_are_broadcast(spark, sf0001):
    from tidemark.operators.upsert import replace_by_key

    target = load(spark, sf0001, "raw_opportunities")
    batch = target.limit(10)
    plan = formatted(replace_by_key(target, batch, ["Id"], batch_key_count=10))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_many_batch_keys_do_not_sort_the_target(spark, sf0001):
    from tidemark.operators.upsert import replace_by_key

    target = load(spark, sf0001, "raw_opportunities")
    batch = target.limit(10)
    merged = replace_by_key(target, batch, ["Id"], batch_key_count=10, broadcast_key_limit=9)
    plan = formatted(merged)
    assert "ShuffledHashJoin" in plan and "LeftAnti" in plan and "Sort " not in plan
    assert merged.count() == replace_by_key(target, batch, ["Id"], batch_key_count=10).count()
