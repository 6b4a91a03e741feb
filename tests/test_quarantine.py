"""Refreshes over dirty tables: what is set aside, what remains, and what a rebuild or a retry leaves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans import jobs, quarantine, runs
from tidemark.sources.contracts import OBJECTS
from tidemark.sources.store import TableStore
from tidemark.sources.tables import load

RAW = [spec.raw_table for spec in OBJECTS]


def test_no_error_check_fails_once_records_are_set_aside(spark, scratch, sf001):
    store = TableStore(spark, scratch, base_dir=sf001)
    result = jobs.refresh_warehouse(store, runs.REFRESH, quarantine=True)
    assert result.ran and result.marker_recorded and len(result.report) == 27
    assert {r[4] for r in result.report} <= {"pass", "warn"}
    for name in RAW:
        assert store.latest_paths(name) == [f"{sf001}/{name}.parquet"]  # raw tables stay as they are
    reasons = {(r.source_table, r.reason) for r in quarantine.report(store).collect()}
    assert {("raw_accounts", "repeated_id"), ("raw_opportunities", "unknown_account"), ("raw_opportunities", "negative_amount")} <= reasons
    aside = store.read("quarantined_raw_opportunities")
    assert aside.columns == [*load(spark, sf001, "raw_opportunities").columns, "reason"]
    again = jobs.refresh_warehouse(store, runs.REFRESH, quarantine=True)
    assert not again.ran


def test_each_rule_decides_over_what_the_earlier_ones_left(spark):
    # Made-up rows: account b has no stamp, so its opportunity must go too.
    accounts = spark.createDataFrame(
        [("a", "2026-01-01T00:00:00Z", "false", 1), ("a", "2026-01-02T00:00:00Z", "true", 2), ("a", "2026-01-01T12:00:00Z", None, 3),
         ("b", "", "false", 4), ("c", None, "true", 5), (None, "2026-01-01T00:00:00Z", "false", 6)],
        "Id string, SystemModstamp string, IsDeleted string, row int",
    ).withColumn("extracted_at", F.lit(dt.datetime(2026, 1, 3)))
    judged = {r.row: r.reason for r in quarantine.judge_accounts(accounts).collect()}
    assert judged == {1: "repeated_id", 2: "repeated_id", 3: None, 4: "missing_stamp", 5: None, 6: "missing_id"}
    current = spark.createDataFrame(
        [("1", "a", 5), ("2", "b", -5), ("3", None, -1), ("4", None, None), (None, "z", 1)], "opportunity_id string, account_id string, amount int"
    )
    barred = quarantine.barred_opportunities(current, spark.createDataFrame([("a",)], "account_id string"))
    assert {r.Id: r.reason for r in barred.collect()} == {"2": "unknown_account", "3": "negative_amount"}


def test_merging_recent_loads_equals_merging_all(spark, scratch, sf001):
    def refreshed(folder, since):
        store = TableStore(spark, f"{scratch}/{folder}", base_dir=sf001)
        state = runs.two_run_current_state(store, jobs.OPPORTUNITY)
        raw = store.read("raw_opportunities")
        model = jobs.CURRENT_MODELS[jobs.OPPORTUNITY]
        merged = model.build(model.staging.apply(jobs.recent_loads(raw, since)), state)
        return sorted(map(str, merged.select("opportunity_id", "systemmodstamp").collect()))

    assert refreshed("recent", dt.datetime(2026, 2, 13)) == refreshed("all", None)


def test_a_rebuild_does_not_depend_on_what_was_there(spark, scratch, sf0001):
    found = []
    for folder in ("empty", "kept"):
        store = TableStore(spark, f"{scratch}/{folder}", base_dir=sf0001)
        if folder == "kept":
            runs.two_run_current_state(store, jobs.OPPORTUNITY)
        jobs.rebuild_current_state(store)
        found.append(sorted(map(str, store.read("fct_opportunities").select("opportunity_id", "source_last_modified_at").collect())))
    assert found[0] == found[1] and found[0]


def test_a_retry_loads_only_what_failed(spark, scratch, sf0001):
    store = TableStore(spark, scratch, base_dir=sf0001)
    sources = {name: load(spark, sf0001, table) for name, table in runs.FEED_TABLES.items()}
    jobs.extraction_run(store, sources | {"Contact": sources["Contact"].drop("Id")}, runs.EXTRACTION)
    before = {name: store.latest_paths(name) for name in RAW}
    retry = jobs.Run(runs.EXTRACTION.time + dt.timedelta(minutes=5), runs.EXTRACTION.run_id)
    assert [r.sf_object for r in jobs.retry_run(store, sources, retry)] == ["Contact"]
    changed = [name for name in RAW if store.latest_paths(name) != before[name]]
    assert changed == ["raw_contacts"]
    assert jobs.retry_run(store, sources, retry) == []
    report = {r.sf_object: r for r in jobs.load_report(store, retry.run_id).collect()}
    whole = TableStore(spark, f"{scratch}/whole", base_dir=sf0001)
    jobs.raise_failed(jobs.extraction_run(whole, sources, runs.EXTRACTION))
    expected = {r.sf_object: r for r in jobs.load_report(whole, retry.run_id).collect()}
    assert {k: r[1:3] for k, r in report.items()} == {k: r[1:3] for k, r in expected.items()}
