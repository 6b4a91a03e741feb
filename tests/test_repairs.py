"""Repairs leave the stored layers as promised, and a second one finds nothing to do."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans import jobs, models, repairs, runs
from tidemark.sources.contracts import CONTACT, OBJECTS, OPPORTUNITY
from tidemark.sources.store import TableStore
from tidemark.sources.tables import load

UTC = dt.timezone.utc


def rows(df):
    return sorted(map(str, df.collect()))


def contact_export(spark, *versions):
    """Made-up contact versions: id, change stamp, deleted."""
    return spark.createDataFrame(versions, "Id string, SystemModstamp string, IsDeleted boolean")


def test_a_second_repair_finds_nothing_and_marks_stay(spark, odd):
    store = runs.new_store(spark, odd)
    for spec in OBJECTS:
        source = load(spark, odd, runs.FEED_TABLES[spec.sf_object])
        jobs.ingest_object(store, source, spec, runs.EXTRACTION)
        before, marks = store.read(spec.raw_table), rows(store.read(jobs.WATERMARKS))
        missed = repairs.land_missed_changes(store, source, spec, runs.REPAIR)
        after = store.read(spec.raw_table)
        mended = missed.select(F.col("record_id").alias("Id"))
        assert rows(after.join(mended, "Id", "left_anti")) == rows(before.join(mended, "Id", "left_anti"))
        landed = after.join(mended, "Id", "left_semi")
        assert landed.select("Id").distinct().count() == missed.count()
        assert landed.where(F.col("dag_run_id") != runs.REPAIR.run_id).isEmpty()
        assert repairs.land_missed_changes(store, source, spec, runs.REPAIR).isEmpty()
        assert rows(store.read(jobs.WATERMARKS)) == marks


def test_erased_contacts_stay_away_until_restored(spark, scratch):
    store = TableStore(spark, scratch)
    day = lambda d: f"2026-03-{d:02d}T00:00:00.000+0000"
    run = lambda d: jobs.Run(dt.datetime(2026, 3, d, 12, tzinfo=UTC), f"day-{d}")
    first = contact_export(
        spark, ("gone", day(1), False), ("gone", day(2), True), ("back", day(1), True), ("back", day(2), False), ("kept", day(2), False)
    )
    jobs.ingest_object(store, first, CONTACT, run(2))
    store.write("current_contacts", models.current_contacts(models.stg_contacts(store.read(CONTACT.raw_table))))
    found = repairs.erase_deleted_contacts(store).collect()
    assert [(r.contact_id, r.erased_rows, r.had_live_version) for r in found] == [("gone", 2, True)]
    ids = lambda table, key: {r[0] for r in store.read(table).select(key).collect()}
    assert ids(CONTACT.raw_table, "Id") == ids("current_contacts", "contact_id") == {"back", "kept"}
    assert repairs.erase_deleted_contacts(store).isEmpty()

    # The export offers the erased versions again: alone they change nothing, with others only those land.
    lookback = dt.timedelta(days=30)
    raw = rows(store.read(CONTACT.raw_table))
    jobs.ingest_object(store, first.where("Id = 'gone'"), CONTACT, run(3), lookback=lookback)
    assert rows(store.read(CONTACT.raw_table)) == raw
    restored = first.union(contact_export(spark, ("gone", day(4), False)))
    jobs.ingest_object(store, restored, CONTACT, run(4), lookback=lookback)
    versions = store.read(CONTACT.raw_table).where("Id = 'gone'").select("SystemModstamp").collect()
    assert [v[0] for v in versions] == [day(4)]


def test_all_contacts_may_be_erased(spark, scratch):
    store = TableStore(spark, scratch)
    run = jobs.Run(dt.datetime(2026, 3, 2, tzinfo=UTC), "only")
    jobs.ingest_object(store, contact_export(spark, ("gone", "2026-03-01T00:00:00.000+0000", True)), CONTACT, run)
    assert repairs.erase_deleted_contacts(store).count() == 1
    assert store.read(CONTACT.raw_table).isEmpty()


def test_filled_snapshots_leave_stored_days_as_they_were(spark, sf0001):
    store = runs.new_store(spark, sf0001)
    jobs.seed_history(store, load(spark, sf0001, "opportunity_snapshots"))
    stored = store.read_partitioned(jobs.HISTORY, jobs.history_schema())
    before, days = rows(stored), {r[0] for r in stored.select("snapshot_date").distinct().collect()}
    staged = models.stg_opportunities(store.read(OPPORTUNITY.raw_table))
    filled = repairs.fill_missing_snapshots(store, staged, runs.LAST_SNAPSHOT_DAY)
    new = {r[0] for r in filled.select("snapshot_date").distinct().collect()}
    every = {min(days) + dt.timedelta(days=i) for i in range((runs.LAST_SNAPSHOT_DAY - min(days)).days + 1)}
    assert new == every - days and new
    after = store.read_partitioned(jobs.HISTORY, jobs.history_schema())
    assert rows(after.where(F.col("snapshot_date").isin(list(days)))) == before
    assert after.count() == len(before) + filled.count()
    assert repairs.fill_missing_snapshots(store, staged, runs.LAST_SNAPSHOT_DAY).isEmpty()


def test_the_change_feed_turns_the_old_fact_into_the_new_one(spark, sf0001):
    store = runs.new_store(spark, sf0001)
    for spec in (runs.ACCOUNT, OPPORTUNITY):
        jobs.ingest_object(store, load(spark, sf0001, runs.FEED_TABLES[spec.sf_object]), spec, runs.EXTRACTION)
    repairs.build_fact(store)
    before, paths = store.read(repairs.FACT).drop("raw_extracted_at"), set(store.latest_paths(repairs.FACT))
    few = load(spark, sf0001, "opportunity_feed_next").orderBy(F.desc("SystemModstamp")).limit(3)
    jobs.ingest_object(store, few, OPPORTUNITY, runs.NEXT_EXTRACTION)
    feed = repairs.update_fact(store, runs.NEXT_EXTRACTION)
    after = store.read(repairs.FACT).drop("raw_extracted_at")
    assert not feed.isEmpty()
    applied = before.join(feed, "opportunity_id", "left_anti").unionByName(feed.select(*before.columns))
    assert rows(applied) == rows(after)
    assert len(set(store.latest_paths(repairs.FACT)) - paths) <= 3
    rebuilt = models.fct_opportunities(store.read("current_opportunities"), store.read("dim_accounts"))
    assert rows(rebuilt.drop("raw_extracted_at").select(*after.columns)) == rows(after)
