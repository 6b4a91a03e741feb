"""Jobs that mend or extend stored layers outside the regular runs.

Regular loads see only what changed after the last mark, so some changes never
arrive, deleted contacts keep their older versions, and days without a refresh
have no snapshot.  Each job here writes the tables it mends and returns what it
did.  Marks stay as the loads set them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import session
from tidemark.operators.current_state import since_target_max
from tidemark.operators.upsert import replace_by_key
from tidemark.plans import history, jobs, models
from tidemark.sources import exports
from tidemark.sources.contracts import ACCOUNT, CONTACT, OPPORTUNITY, ObjectSpec
from tidemark.sources.store import TableStore

# ------------------------------------------------------------ missed changes


def latest_stamps(rows: DataFrame, spec: ObjectSpec, name: str) -> DataFrame:
    """The newest change stamp of each record, NULL if it has none."""
    return (
        rows.where(F.col(spec.key).isNotNull())
        .groupBy(F.col(spec.key).alias("record_id"))
        .agg(F.max(exports.stamp_instant(spec)).alias(name))
    )


def missed_changes(source: DataFrame, raw: DataFrame, spec: ObjectSpec) -> DataFrame:
    """Records whose newest version in the export is newer than any landed one."""
    offered = latest_stamps(source, spec, "recovered_stamp").where("recovered_stamp is not null")
    landed = latest_stamps(raw, spec, "landed_stamp")
    return (
        offered.join(landed, "record_id", "left")
        .where("landed_stamp is null or landed_stamp < recovered_stamp")
        .select(F.lit(spec.sf_object).alias("sf_object"), "record_id", "landed_stamp", "recovered_stamp")
    )


def land_missed_changes(store: TableStore, source: DataFrame, spec: ObjectSpec, run: jobs.Run) -> DataFrame:
    """Land the newest exported version of every record that the loads missed.

    The whole export is compared, whatever the mark.  No record goes back to an
    older version, so a second repair finds nothing.
    """
    session.ensure_checkpoint_dir(store.spark)
    missed = missed_changes(source, store.read(spec.raw_table, spec.raw_schema()), spec).checkpoint(eager=True)
    newest = (F.col(spec.key) == F.col("record_id")) & (exports.stamp_instant(spec) == F.col("recovered_stamp"))
    batch, _ = jobs.extract_batch(source.join(missed.select("record_id", "recovered_stamp"), newest, "left_semi"), spec, None, run)
    found = missed.count()
    if found:
        jobs.write_raw(store, spec, batch.checkpoint(eager=True), found)
    return missed


def late_changes(source: DataFrame, raw: DataFrame, spec: ObjectSpec, mark: dt.datetime, cutoff: dt.datetime | None) -> DataFrame:
    """Live changes that only the overlap before ``mark`` lets the next load see, yet older than ``cutoff``.

    Changes that ``raw`` already holds are left out.
    """
    stamp = exports.stamp_instant(spec)
    late = (
        exports.incremental_scan(source.where(~F.col("IsDeleted")), stamp, exports.overlap_bound(mark))
        .select(spec.key, stamp.alias("change_time"))
        .where((F.col("change_time") <= F.lit(mark)) & (F.col("change_time") < F.lit(cutoff).cast("timestamp")))
        .distinct()
    )
    return late.join(raw.select(spec.key, stamp.alias("change_time")), [spec.key, "change_time"], "left_anti")


# ------------------------------------------------------------ erasure


def deleted_contacts(staged: DataFrame) -> DataFrame:
    """Contacts whose newest version is deleted, with all their rows counted.

    Among equally new versions one deleted is enough.  Versions without a stamp
    are older than all others.
    """
    deleted = F.coalesce("is_deleted", F.lit(False))
    return (
        staged.where("contact_id is not null")
        .groupBy("contact_id")
        .agg(
            F.max(F.struct("systemmodstamp", deleted.alias("deleted"))).alias("newest"),
            F.count(F.lit(1)).alias("erased_rows"),
            F.max(~deleted).alias("had_live_version"),
        )
        .where("newest.deleted")
        .select("contact_id", F.col("newest.systemmodstamp").alias("deleted_at"), "erased_rows", "had_live_version")
    )


def erase_deleted_contacts(store: TableStore) -> DataFrame:
    """Erase every version of contacts deleted at the source from raw, current state and quarantine.

    Their ids and times of deletion are stored first, so that no load lands the
    erased versions again, also not after a crash half way.  A contact restored
    later lands as a new one.  Earlier versions of the tables stay in their
    folders until the storage's own retention removes them.
    """
    session.ensure_checkpoint_dir(store.spark)
    raw = store.read(CONTACT.raw_table, CONTACT.raw_schema())
    erased = deleted_contacts(models.stg_contacts(raw)).checkpoint(eager=True)
    if erased.isEmpty():
        return erased
    record = erased.select(F.col("contact_id").alias("record_id"), "deleted_at")
    known = store.read(jobs.erased_table(CONTACT), record.schema)
    store.write(jobs.erased_table(CONTACT), replace_by_key(known, record, ["record_id"]))
    ids = erased.select("contact_id")
    remaining = lambda rows, key: rows.join(ids, rows[key] == ids["contact_id"], "left_anti")
    # Deleted contacts lie in all buckets, so the table is written whole.
    store.write_in_buckets(CONTACT.raw_table, CONTACT.key, remaining(raw, CONTACT.key))
    for table, key in ((models.CURRENT_CONTACTS.name, "contact_id"), (f"quarantined_{CONTACT.raw_table}", CONTACT.key)):
        stored = store.read(table)
        if stored is not None:
            store.write(table, remaining(stored, key))
    return erased


# ------------------------------------------------------------ snapshots


def fill_missing_snapshots(store: TableStore, versions: DataFrame, last_day: dt.date) -> DataFrame:
    """Add a snapshot for each day without one; days already stored stay as they are."""
    session.ensure_checkpoint_dir(store.spark)
    stored = store.read_partitioned(jobs.HISTORY, jobs.history_schema())
    filled = history.states_on_missing_days(stored, versions, last_day).select(*models.SNAPSHOT_COLUMNS).checkpoint(eager=True)
    store.overwrite_partitions(jobs.HISTORY, filled.repartition("snapshot_date"), "snapshot_date")
    return filled


# ------------------------------------------------------------ fact from new changes alone

FACT = "fct_opportunities"
FACT_CHANGES = "fct_opportunity_changes"


def build_fact(store: TableStore) -> None:
    """First build of current state and fact, in buckets that later loads update one by one."""
    session.ensure_checkpoint_dir(store.spark)
    staged = lambda spec: jobs.CURRENT_MODELS[spec].staging.apply(store.read(spec.raw_table, spec.raw_schema()))
    store.write("current_accounts", models.current_accounts(staged(ACCOUNT)))
    store.write("dim_accounts", models.dim_accounts(store.read("current_accounts")))
    current = models.current_opportunities(staged(OPPORTUNITY)).checkpoint(eager=True)
    store.write_in_buckets("current_opportunities", "opportunity_id", current)
    fact = models.fct_opportunities(current, store.read("dim_accounts")).checkpoint(eager=True)
    store.write_in_buckets(FACT, "opportunity_id", fact)


def fact_changes(before: DataFrame, rows: DataFrame) -> DataFrame:
    """Those of the new fact ``rows`` that say something new; a later load time alone does not."""
    compared = [c for c in rows.columns if c not in ("opportunity_id", "raw_extracted_at")]
    old = before.where("opportunity_id is not null").select("opportunity_id", F.struct(*compared).alias("old"))
    added = F.col("old").isNull()
    return (
        rows.where("opportunity_id is not null")
        .join(old, "opportunity_id", "left")
        .where(added | ~F.struct(*compared).eqNullSafe(F.col("old")))
        .select(
            "opportunity_id",
            F.when(added, "added").otherwise("updated").alias("change"),
            F.col("old.source_last_modified_at").alias("previous_modified_at"),
            *compared,
        )
    )


def update_fact(store: TableStore, run: jobs.Run) -> DataFrame:
    """Bring the stored fact up to date with the rows that ``run`` landed, and return what changed.

    Only the new rows are typed and ranked, and only the buckets that hold
    their opportunities are read and written.  The changes are stored before
    the fact, since they can't be told apart afterwards.
    """
    session.ensure_checkpoint_dir(store.spark)
    landed = store.read(OPPORTUNITY.raw_table).where(F.col("dag_run_id") == run.run_id)
    new = since_target_max(models.stg_opportunities(landed), store.read("current_opportunities"), "systemmodstamp")
    winners = models.current_opportunities(new).checkpoint(eager=True)
    rows = models.fct_opportunities(winners, store.read("dim_accounts")).checkpoint(eager=True)
    count = rows.count()

    def merge_fact(stored: DataFrame) -> DataFrame:
        store.write(FACT_CHANGES, fact_changes(stored, rows))
        return replace_by_key(stored, rows, ["opportunity_id"], batch_key_count=count)

    if count:
        store.upsert(FACT, "opportunity_id", rows, merge_fact)
        merge = lambda stored: replace_by_key(stored, winners, ["opportunity_id"], batch_key_count=count)
        store.upsert("current_opportunities", "opportunity_id", winners, merge)
    else:
        store.write(FACT_CHANGES, fact_changes(store.read(FACT), rows))
    return store.read(FACT_CHANGES)
