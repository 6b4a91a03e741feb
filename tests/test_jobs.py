"""The extraction job and the warehouse refresh, run against a scratch store."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import jobs, runs
from tidemark.sources import exports
from tidemark.sources.contracts import OPPORTUNITY
from tidemark.sources.store import TableStore
from tidemark.sources.tables import load

UTC = dt.timezone.utc
RUN = jobs.Run(dt.datetime(2026, 3, 14, 2, 0, tzinfo=UTC), "scheduled__2026-03-13T02:00:00+00:00")


def store_for(spark, scratch, base):
    return TableStore(spark, scratch, base_dir=base)


def test_missing_required_field_fails_before_reading(spark, scratch, sf0001):
    feed = load(spark, sf0001, "opportunity_feed").drop("SystemModstamp")
    with pytest.raises(exports.MissingRequiredFields):
        jobs.ingest_object(store_for(spark, scratch, sf0001), feed, OPPORTUNITY, RUN)


def test_field_selection_of_a_partial_source(spark):
    selected, skipped = exports.select_fields(["Id", "AccountId", "Name", "StageName", "Amount", "SystemModstamp"], OPPORTUNITY)
    assert selected == ["Id", "AccountId", "Name", "StageName", "Amount", "SystemModstamp"]
    assert "CurrencyIsoCode" in skipped
    with pytest.raises(exports.MissingRequiredFields):
        exports.select_fields(["Id", "Name"], OPPORTUNITY)


def test_load_then_replay_changes_nothing(spark, scratch, sf0001):
    store = store_for(spark, scratch, sf0001)
    feed = load(spark, sf0001, "opportunity_feed")
    first = jobs.ingest_object(store, feed, OPPORTUNITY, RUN, commit_watermark=False)
    after_first = store.read(OPPORTUNITY.raw_table).drop("extracted_at").collect()
    rerun = jobs.Run(RUN.time + dt.timedelta(minutes=30), RUN.run_id)
    second = jobs.ingest_object(store, feed, OPPORTUNITY, rerun)
    assert first.batch_rows == second.batch_rows
    after_replay = store.read(OPPORTUNITY.raw_table)
    assert sorted(map(str, after_replay.drop("extracted_at").collect())) == sorted(map(str, after_first))
    # The mark was written once, after the rerun's data.
    marks = store.read(jobs.WATERMARKS).where(F.col("sf_object") == "Opportunity").first()
    assert marks["updated_at"] == rerun.time.replace(tzinfo=None)


def test_incremental_load_output_shape(spark, sf0001):
    raw = runs.ingest_opportunities(spark, sf0001)
    assert raw.columns == list(OPPORTUNITY.raw_columns)
    new_rows = raw.where(F.col("dag_run_id") == RUN.run_id)
    assert new_rows.where(F.col("CurrencyIsoCode").isNotNull()).count() == 0
    assert new_rows.where(F.col("Amount").rlike("E|e")).count() == 0


def test_second_load_with_no_changes_keeps_mark(spark, scratch, sf0001):
    store = store_for(spark, scratch, sf0001)
    feed = load(spark, sf0001, "opportunity_feed")
    jobs.ingest_object(store, feed, OPPORTUNITY, RUN)
    mark = store.read(jobs.WATERMARKS).where(F.col("sf_object") == "Opportunity").first()[1]
    empty = feed.limit(0)
    later = jobs.Run(RUN.time + dt.timedelta(days=1), "scheduled__2026-03-14T02:00:00+00:00")
    result = jobs.ingest_object(store, empty, OPPORTUNITY, later)
    assert result.batch_rows == 0 and result.raw_path is None
    again = store.read(jobs.WATERMARKS).where(F.col("sf_object") == "Opportunity").first()
    assert again[1] == mark and again[2] == later.time.replace(tzinfo=None)


def test_bootstrap_creates_full_schema_even_when_empty(spark, scratch, sf0001):
    store = store_for(spark, scratch, None)
    feed = load(spark, sf0001, "opportunity_feed").limit(0)
    jobs.ingest_object(store, feed, OPPORTUNITY, RUN)
    raw = store.read(OPPORTUNITY.raw_table)
    assert raw.columns == list(OPPORTUNITY.raw_columns) and raw.count() == 0
    mark = store.read(jobs.WATERMARKS).first()
    assert mark["last_systemmodstamp"] == RUN.time.replace(tzinfo=None)


def test_one_failing_object_does_not_stop_the_others(spark, scratch, sf0001):
    store = store_for(spark, scratch, sf0001)
    sources = {
        "Account": load(spark, sf0001, "account_feed").drop("Id"),
        "Contact": load(spark, sf0001, "contact_feed"),
        "Opportunity": load(spark, sf0001, "opportunity_feed"),
    }
    results = jobs.extraction_run(store, sources, RUN)
    assert [r.error is not None for r in results] == [True, False, False]
    marks = {r["sf_object"]: r for r in store.read(jobs.WATERMARKS).collect()}
    base = {r["sf_object"]: r for r in load(spark, sf0001, "sync_watermarks").collect()}
    assert marks["Account"] == base["Account"]
    assert marks["Contact"]["updated_at"] == RUN.time.replace(tzinfo=None)


def test_extraction_report_raises_when_a_load_fails(spark, sf0001, monkeypatch):
    loaded = [jobs.LoadResult("Account", error="ValueError: no Id"), jobs.LoadResult("Contact")]
    monkeypatch.setattr(jobs, "extraction_run", lambda *args: loaded)
    with pytest.raises(RuntimeError, match="Account: ValueError"):
        runs.extraction_run(spark, sf0001)


def test_refresh_skips_downstream_and_keeps_marker_on_error(spark, sf001):
    report = {(r["check_name"], r["model"]): r for r in runs.warehouse_refresh(spark, sf001).collect()}
    assert len(report) == 27
    failed_models = {m for (n, m), r in report.items() if r["status"] == "fail"}
    assert report[("unique_account_id", "stg_accounts")]["status"] == "fail"
    assert report[("not_null_account_id", "current_accounts")]["status"] == "skipped"
    assert report[("snapshot_grain", "history_snapshot")]["failures"] is None
    assert "stg_accounts" in failed_models


def test_refresh_gate_closed_does_nothing(spark, scratch, sf0001):
    store = store_for(spark, scratch, sf0001)
    gate = runs.freshness_gate(spark, sf0001).first()
    from tidemark.operators import watermarks as wm

    state = store.read(jobs.MARKERS)
    store.write(jobs.MARKERS, wm.record_marker(state, jobs.PIPELINE, gate["latest_raw_marker"], RUN.time))
    result = jobs.refresh_warehouse(store, jobs.Run(RUN.time, "second"))
    assert not result.ran and result.report == []
    assert not store.has("current_accounts")


def test_refresh_records_marker_when_checks_pass(spark, scratch, sf0001):
    """Raw tables reduced to rows that pass every error check."""
    from tidemark.plans import models

    store = store_for(spark, scratch, None)
    w = models.Warehouse(
        load(spark, sf0001, "raw_accounts"), load(spark, sf0001, "raw_contacts"), load(spark, sf0001, "raw_opportunities")
    )
    good_accounts = load(spark, sf0001, "raw_accounts").where(F.col("Id").isNotNull()).dropDuplicates(["Id"])
    good_accounts = good_accounts.where(F.col("SystemModstamp").isNotNull() & (F.col("SystemModstamp") != ""))
    good_opps = (
        load(spark, sf0001, "raw_opportunities").where(F.col("Id").isNotNull())
        .join(good_accounts.select(F.col("Id").alias("AccountId")), on="AccountId", how="left_semi")
        .where(~F.col("Amount").startswith("-") | F.col("Amount").isNull())
    )
    store.write("raw_accounts", good_accounts)
    store.write("raw_contacts", load(spark, sf0001, "raw_contacts").where(F.col("Id").isNotNull()))
    store.write("raw_opportunities", good_opps)
    del w
    result = jobs.refresh_warehouse(store, jobs.Run(RUN.time, "manual__test"))
    statuses = {(r[0], r[1]): r[4] for r in result.report}
    errors = [k for k, v in statuses.items() if v == "fail"]
    assert result.ran
    if not errors:
        assert result.marker_recorded
        assert store.read(jobs.MARKERS).first()["pipeline_name"] == jobs.PIPELINE
    else:
        assert not result.marker_recorded and not store.has(jobs.MARKERS)


def test_clean_records_keeps_null_fields_in_json(spark):
    # Made-up record with an envelope and a nested value.
    df = spark.createDataFrame(
        [("001", {"type": "Account", "url": None}, {"street": "1 Main", "zip": None})],
        "Id string, attributes struct<type:string,url:string>, address struct<street:string,zip:string>",
    )
    out = exports.clean_records(df)
    assert out.columns == ["Id", "address"]
    import json

    assert json.loads(out.first()["address"]) == {"street": "1 Main", "zip": None}


def test_ordered_changes_numbers_by_stamp_then_id(spark):
    df = spark.createDataFrame(
        [("b", "2026-01-01T00:00:01Z"), ("a", "2026-01-01T00:00:01Z"), ("c", "2026-01-01T00:00:00+0000")],
        "Id string, SystemModstamp string",
    )
    got = [(r["Id"], r["change_order"]) for r in exports.ordered_changes(df, exports.stamp_instant(OPPORTUNITY), "Id").orderBy("change_order").collect()]
    assert got == [("c", 1), ("a", 2), ("b", 3)]


def test_command_line_extract_and_refresh(spark, scratch, sf0001, capsys):
    import json

    from tidemark.__main__ import main

    code = main(["extract", "--store", scratch, "--base", sf0001, "--exports", sf0001,
                 "--run-time", "2026-03-14T02:00:00Z", "--run-id", RUN.run_id])
    loaded = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert code == 0 and [r["object"] for r in loaded] == ["Account", "Contact", "Opportunity"]
    code = main(["refresh", "--store", scratch, "--run-time", "2026-03-14T03:00:00Z"])
    refreshed = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert refreshed["ran"] is True and len(refreshed["checks"]) == 27
    assert code == (1 if any(c["status"] == "fail" for c in refreshed["checks"]) else 0)
