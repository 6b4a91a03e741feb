"""Runs of the two jobs against a folder of landed tables.

Each function opens a fresh table store under the session's shared folder
(``spark.checkpoint.dir``), backed by the given data folder, so the landed
tables are read in place and every write lands in the new store.  It then
runs the job for the cycle it names and returns the table the run leaves
behind.  Run times and run ids are those of that daily cycle.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import session
from tidemark.operators import watermarks as wm
from tidemark.plans import checks, jobs, models, quarantine, repairs
from tidemark.sources import exports
from tidemark.sources.contracts import ACCOUNT, CONTACT, FEED_TABLES, OBJECTS, OPPORTUNITY, ObjectSpec
from tidemark.sources.store import TableStore
from tidemark.sources.tables import export_glob, load
from tidemark.streaming.current_state import TABLE as STREAMED_CURRENT, stream_current_state
from tidemark.streaming.ingest import stream_ingest

UTC = dt.timezone.utc

# The daily extraction cycle: its run time and run id.
EXTRACTION = jobs.Run(dt.datetime(2026, 3, 14, 2, 0, tzinfo=UTC), "scheduled__2026-03-13T02:00:00+00:00")
# A restart of the same extraction half an hour later.
EXTRACTION_RERUN = jobs.Run(dt.datetime(2026, 3, 14, 2, 30, tzinfo=UTC), EXTRACTION.run_id)
# The hourly refresh that follows the 2026-02-14 load, and its completion time.
REFRESH = jobs.Run(dt.datetime(2026, 2, 14, 3, 0, tzinfo=UTC), "scheduled__2026-02-14T03:00:00+00:00")
# The refresh that follows the daily extraction.
EXTRACTION_REFRESH = jobs.Run(dt.datetime(2026, 3, 14, 3, 0, tzinfo=UTC), "scheduled__2026-03-14T03:00:00+00:00")
REFRESH_DONE = dt.datetime(2026, 2, 14, 3, 20, tzinfo=UTC)
# Day of the same-day snapshot rerun.
SNAPSHOT_RERUN_DAY = dt.date(2026, 2, 13)


def new_store(spark: SparkSession, data_dir: str | None) -> TableStore:
    """A fresh store in the shared folder, reading landed tables from ``data_dir``."""
    session.prepare(spark)
    root = f"{session.ensure_checkpoint_dir(spark)}/tidemark-runs/{uuid.uuid4().hex}"
    return TableStore(spark, root, base_dir=data_dir)


def _feed(spark: SparkSession, data_dir: str, spec: ObjectSpec) -> DataFrame:
    return load(spark, data_dir, FEED_TABLES[spec.sf_object])


def _ingest(spark: SparkSession, data_dir: str, spec: ObjectSpec) -> DataFrame:
    store = new_store(spark, data_dir)
    jobs.ingest_object(store, _feed(spark, data_dir, spec), spec, EXTRACTION)
    return store.read(spec.raw_table)


# ------------------------------------------------------------ extraction


def ingest_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, OPPORTUNITY)


def ingest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, ACCOUNT)


def ingest_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, CONTACT)


def extraction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marks after loading all objects; raises once all have ended if one failed."""
    store = new_store(spark, data_dir)
    sources = {spec.sf_object: _feed(spark, data_dir, spec) for spec in OBJECTS}
    jobs.raise_failed(jobs.extraction_run(store, sources, EXTRACTION))
    return store.read(jobs.WATERMARKS)


def ingest_replay_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    store = new_store(spark, data_dir)
    feed = _feed(spark, data_dir, OPPORTUNITY)
    jobs.ingest_object(store, feed, OPPORTUNITY, EXTRACTION, commit_watermark=False)
    jobs.ingest_object(store, feed, OPPORTUNITY, EXTRACTION_RERUN)
    return store.read(OPPORTUNITY.raw_table)


def bootstrap_load_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load into an empty store: no mark, no raw table."""
    store = new_store(spark, None)
    jobs.ingest_object(store, _feed(spark, data_dir, OPPORTUNITY), OPPORTUNITY, EXTRACTION)
    return store.read(OPPORTUNITY.raw_table)


def field_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return exports.field_selection_report(spark, {spec: _feed(spark, data_dir, spec) for spec in OBJECTS})


def _window_stats(spark: SparkSession, data_dir: str, state: DataFrame) -> DataFrame:
    """Per object: stored mark, rows after the overlap bound and their newest stamp."""
    frames = []
    for spec in OBJECTS:
        current = wm.stored_watermark(state, spec.sf_object)
        stamp = exports.stamp_instant(spec)
        window = exports.incremental_scan(_feed(spark, data_dir, spec), stamp, exports.overlap_bound(current))
        frames.append(
            window.agg(F.count(F.lit(1)).alias("batch_rows"), F.max(stamp).alias("batch_max")).select(
                F.lit(spec.sf_object).alias("sf_object"),
                F.lit(current).cast(T.TimestampType()).alias("current_watermark"),
                "batch_rows",
                "batch_max",
            )
        )
    return checks.union_all(frames)


def next_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    stats = _window_stats(spark, data_dir, load(spark, data_dir, jobs.WATERMARKS))
    return stats.withColumn(
        "next_watermark",
        wm.next_watermark_column(F.col("batch_max"), F.col("current_watermark"), EXTRACTION.time),
    )


def monotonic_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    stats = _window_stats(spark, data_dir, load(spark, data_dir, jobs.WATERMARKS))
    return stats.select(
        "sf_object", "current_watermark", "batch_max",
        wm.next_watermark_column(F.col("batch_max"), F.col("current_watermark"), EXTRACTION.time, monotonic=True)
        .alias("next_watermark"),
    )


def incremental_window(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    state = load(spark, data_dir, jobs.WATERMARKS)
    bound = exports.overlap_bound(wm.stored_watermark(state, OPPORTUNITY.sf_object))
    stamp = exports.stamp_instant(OPPORTUNITY)
    window = exports.incremental_scan(_feed(spark, data_dir, OPPORTUNITY), stamp, bound).select(
        "Id", "SystemModstamp", stamp.alias("change_time")
    )
    return exports.ordered_changes(window, F.col("change_time"), "Id")


def missed_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export changes at or before the overlap bound that raw never received
    in that or a newer version: the incremental load cannot recover them."""
    session.prepare(spark)
    state = load(spark, data_dir, jobs.WATERMARKS)
    bound = exports.overlap_bound(wm.stored_watermark(state, OPPORTUNITY.sf_object))
    stamp = exports.stamp_instant(OPPORTUNITY)
    late = (
        _feed(spark, data_dir, OPPORTUNITY)
        .select("Id", "SystemModstamp", stamp.alias("change_time"))
        .where(F.col("change_time") <= F.lit(bound))
        .distinct()
    )
    newest_raw = (
        load(spark, data_dir, OPPORTUNITY.raw_table)
        .select("Id", exports.stamp_instant(OPPORTUNITY).alias("raw_stamp"))
        .where(F.col("raw_stamp").isNotNull())
        .groupBy("Id")
        .agg(F.max("raw_stamp").alias("raw_max"))
    )
    return (
        late.join(newest_raw, on="Id", how="left")
        .where(F.col("raw_max").isNull() | (F.col("raw_max") < F.col("change_time")))
        .select(
            "Id", "SystemModstamp", "change_time",
            ((F.unix_micros(F.lit(bound).cast(T.TimestampType())) - F.unix_micros("change_time")) / F.lit(60_000_000.0))
            .alias("minutes_before_bound"),
        )
    )


# ------------------------------------------------------------ refresh state


def freshness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    raws = [load(spark, data_dir, spec.raw_table) for spec in OBJECTS]
    return wm.freshness_gate(wm.latest_raw_marker(*raws), load(spark, data_dir, jobs.MARKERS), jobs.PIPELINE)


def _record(spark: SparkSession, data_dir: str) -> TableStore:
    store = new_store(spark, data_dir)
    gate = freshness_gate(spark, data_dir).first()
    state = store.read(jobs.MARKERS, wm.MARKER_SCHEMA)
    store.write(jobs.MARKERS, wm.record_marker(state, jobs.PIPELINE, gate["latest_raw_marker"], REFRESH_DONE))
    return store


def record_refresh_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    return _record(spark, data_dir).read(jobs.MARKERS)


def gated_refresh_noop(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _record(spark, data_dir)
    raws = [store.read(spec.raw_table) for spec in OBJECTS]
    return wm.freshness_gate(wm.latest_raw_marker(*raws), store.read(jobs.MARKERS), jobs.PIPELINE)


def history_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    store = new_store(spark, data_dir)
    jobs.seed_history(store, load(spark, data_dir, "opportunity_snapshots"))
    fct = models.Warehouse(
        load(spark, data_dir, ACCOUNT.raw_table), None, load(spark, data_dir, OPPORTUNITY.raw_table)
    ).fct_opportunities
    history = jobs.write_history_day(store, fct, SNAPSHOT_RERUN_DAY)
    return history.select(*models.SNAPSHOT_COLUMNS)


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    store = new_store(spark, data_dir)
    jobs.seed_history(store, load(spark, data_dir, "opportunity_snapshots"))
    result = jobs.refresh_warehouse(store, REFRESH)
    return spark.createDataFrame(result.report, checks.REPORT_SCHEMA)


def quarantined_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the refresh sets aside so that no error check fails."""
    store = new_store(spark, data_dir)
    jobs.refresh_warehouse(store, REFRESH, quarantine=True)
    return quarantine.report(store)


def daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The opportunity fact after loading all exports and refreshing every layer from them."""
    store = new_store(spark, data_dir)
    sources = {spec.sf_object: _feed(spark, data_dir, spec) for spec in OBJECTS}
    jobs.raise_failed(jobs.extraction_run(store, sources, EXTRACTION))
    result = jobs.refresh_warehouse(store, EXTRACTION_REFRESH, quarantine=True)
    fact = store.read("fct_opportunities") if result.ran else None
    return fact if fact is not None else models.Warehouse(*[store.read(s.raw_table) for s in OBJECTS]).fct_opportunities.limit(0)


# ------------------------------------------------------------ current state

# Load time up to which the first build of opportunity current state ran.
FIRST_BUILD_LOADS = dt.datetime(2026, 2, 7, 3, 0, tzinfo=UTC)
# Lookback of the late-version-tolerant merge.
MERGE_LOOKBACK = dt.timedelta(days=1)


def two_run_current_state(
    store: TableStore,
    spec: ObjectSpec,
    *,
    lookback: dt.timedelta | None = None,
    first_build: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Current state of an object after a first build on the early loads and
    an incremental merge over all loads, each written to the store.

    ``first_build`` post-processes the first build before it is written
    (for example to give it an older schema).
    """
    raw, model = store.read(spec.raw_table), jobs.CURRENT_MODELS[spec]
    t1 = model.build(model.staging.apply(models.raw_loaded_by(raw, FIRST_BUILD_LOADS)))
    store.write(model.name, first_build(t1) if first_build else t1)
    store.write(model.name, model.build(model.staging.apply(raw), store.read(model.name), lookback=lookback))
    return store.read(model.name)


def two_run_current_opportunities(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return two_run_current_state(new_store(spark, data_dir), OPPORTUNITY, **options)


def current_state_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a rebuild from all raw rows repaired in the current state that two refreshes had left."""
    store = new_store(spark, data_dir)
    before = {spec: two_run_current_state(store, spec) for spec in OBJECTS}
    jobs.rebuild_current_state(store)
    repaired = []
    for spec, old in before.items():
        model = jobs.CURRENT_MODELS[spec]
        stamps = lambda df, name: df.where(F.col(model.key).isNotNull()).select(
            F.col(model.key).alias("record_id"), F.col("systemmodstamp").alias(f"{name}_stamp"), F.lit(True).alias(f"is_{name}")
        )
        both = stamps(old, "old").join(stamps(store.read(model.name), "new"), "record_id", "full")
        action = (
            F.when(F.col("is_new").isNull(), "removed")
            .when(F.col("is_old").isNull(), "added")
            .when(F.col("old_stamp").eqNullSafe(F.col("new_stamp")), "kept")
            .otherwise("updated")
        )
        repaired.append(both.select(F.lit(spec.sf_object).alias("object_name"), "record_id", "old_stamp", "new_stamp", action.alias("action")))
    return checks.union_all(repaired)


def incremental_current_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return two_run_current_opportunities(spark, data_dir)


def current_state_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    return two_run_current_opportunities(spark, data_dir, lookback=MERGE_LOOKBACK)


def incremental_vs_rebuild_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where the incrementally maintained state and a full rebuild disagree."""
    incremental = two_run_current_opportunities(spark, data_dir)
    rebuild = models.current_opportunities(models.stg_opportunities(load(spark, data_dir, OPPORTUNITY.raw_table)))
    return state_diff(incremental, rebuild, "opportunity_id", "systemmodstamp")


def state_diff(left: DataFrame, right: DataFrame, key: str, stamp: str) -> DataFrame:
    """One row per key present on one side only or with differing values.

    NULL keys match each other and NULL values compare equal; ``row_priority``
    is ignored.  A full outer join on the key, so both sides shuffle once.
    """
    compared = [c for c in left.columns if c not in (key, "row_priority")]
    l = left.select(*[F.col(c).alias(f"l_{c}") for c in [key, *compared]]).withColumn("l_here", F.lit(True))
    r = right.select(*[F.col(c).alias(f"r_{c}") for c in [key, *compared]]).withColumn("r_here", F.lit(True))
    joined = l.join(r, F.col(f"l_{key}").eqNullSafe(F.col(f"r_{key}")), "full_outer")
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}"))
    in_left = F.coalesce(F.col("l_here"), F.lit(False))
    in_right = F.coalesce(F.col("r_here"), F.lit(False))
    return joined.where((in_left != in_right) | differs).select(
        F.when(in_left, F.col(f"l_{key}")).otherwise(F.col(f"r_{key}")).alias(key),
        in_left.alias("in_incremental"),
        in_right.alias("in_rebuild"),
        F.col(f"l_{stamp}").alias("incremental_stamp"),
        F.col(f"r_{stamp}").alias("rebuild_stamp"),
    )


# ------------------------------------------------------------ streaming


def stream_ingest_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The opportunity export consumed as a file stream into the raw table."""
    store = new_store(spark, data_dir)
    feed = export_glob(data_dir, FEED_TABLES[OPPORTUNITY.sf_object])
    stream_ingest(spark, store, OPPORTUNITY, feed, f"{store.root}/_stream_ingest")
    return store.read(OPPORTUNITY.raw_table)


def stream_current_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opportunity current state maintained from the raw loads read as a stream."""
    store = new_store(spark, None)
    raw = export_glob(data_dir, OPPORTUNITY.raw_table)
    stream_current_state(spark, store, raw, f"{store.root}/_stream_current")
    return store.read(STREAMED_CURRENT)


# ------------------------------------------------------------ repairs and the day after

# The extraction of the following day.
NEXT_EXTRACTION = jobs.Run(dt.datetime(2026, 3, 15, 2, 0, tzinfo=UTC), "scheduled__2026-03-14T02:00:00+00:00")
# A repair by hand between the two.
REPAIR = jobs.Run(dt.datetime(2026, 3, 14, 9, 0, tzinfo=UTC), "manual__2026-03-14T09:00:00+00:00")
# The last day that had ended before the extraction.
LAST_SNAPSHOT_DAY = dt.date(2026, 3, 13)


def late_change_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late changes that the next load picks up, with what current state shows of them after its merge."""
    store = new_store(spark, data_dir)
    model = jobs.CURRENT_MODELS[OPPORTUNITY]
    staged = lambda: model.staging.apply(store.read(OPPORTUNITY.raw_table))
    mark = jobs.ingest_object(store, _feed(spark, data_dir, OPPORTUNITY), OPPORTUNITY, EXTRACTION).watermark
    store.write(model.name, model.build(staged()))
    cutoff = wm.instant(store.read(model.name).agg(F.unix_micros(F.max("systemmodstamp"))).first()[0])
    following = load(spark, data_dir, "opportunity_feed_next")
    late = repairs.late_changes(following, store.read(OPPORTUNITY.raw_table), OPPORTUNITY, mark, cutoff)
    jobs.ingest_object(store, following, OPPORTUNITY, NEXT_EXTRACTION)
    store.write(model.name, model.build(staged(), store.read(model.name)))
    state = store.read(model.name).select(F.col(model.key).alias("Id"), F.col("systemmodstamp").alias("state_stamp"))
    return late.join(state, "Id", "left")


def missed_change_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a comparison with the whole exports landed after the daily extraction."""
    store = new_store(spark, data_dir)
    sources = {spec.sf_object: _feed(spark, data_dir, spec) for spec in OBJECTS}
    jobs.raise_failed(jobs.extraction_run(store, sources, EXTRACTION))
    return checks.union_all([repairs.land_missed_changes(store, sources[spec.sf_object], spec, REPAIR) for spec in OBJECTS])


def contact_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts erased from all layers after the daily load."""
    store = new_store(spark, data_dir)
    jobs.ingest_object(store, _feed(spark, data_dir, CONTACT), CONTACT, EXTRACTION)
    store.write(models.CURRENT_CONTACTS.name, models.current_contacts(models.stg_contacts(store.read(CONTACT.raw_table))))
    return repairs.erase_deleted_contacts(store)


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots added for the days on which no refresh ran, from landed and exported versions."""
    store = new_store(spark, data_dir)
    jobs.seed_history(store, load(spark, data_dir, "opportunity_snapshots"))
    export, _ = jobs.extract_batch(_feed(spark, data_dir, OPPORTUNITY), OPPORTUNITY, None, EXTRACTION)
    versions = store.read(OPPORTUNITY.raw_table).select(*export.columns).union(export)
    return repairs.fill_missing_snapshots(store, models.stg_opportunities(versions), LAST_SNAPSHOT_DAY)


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the opportunity fact that the next day's load added or changed."""
    store = new_store(spark, data_dir)
    for spec in (ACCOUNT, OPPORTUNITY):
        jobs.ingest_object(store, _feed(spark, data_dir, spec), spec, EXTRACTION)
    repairs.build_fact(store)
    jobs.ingest_object(store, load(spark, data_dir, "opportunity_feed_next"), OPPORTUNITY, NEXT_EXTRACTION)
    return repairs.update_fact(store, NEXT_EXTRACTION)
