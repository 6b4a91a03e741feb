"""The two jobs: extraction (source exports -> raw) and the warehouse refresh.

Only these functions write.  Both follow the same commit order: data first,
state last, so a crash between the two replays the same window and the
keyed upsert makes the replay harmless.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import session
from tidemark.operators import watermarks as wm
from tidemark.operators.snapshot import stamp_snapshot, upsert_snapshot_day
from tidemark.operators.upsert import replace_by_key
from tidemark.plans import checks as chk
from tidemark.plans import models as mdl
from tidemark.plans.models import SNAPSHOT_COLUMNS
from tidemark.plans.quarantine import set_aside
from tidemark.sources import exports
from tidemark.sources.contracts import ACCOUNT, CONTACT, OBJECTS, OPPORTUNITY, ObjectSpec
from tidemark.sources.store import TableStore

WATERMARKS = "sync_watermarks"
MARKERS = "refresh_markers"
#: Which object finished under which run, so that a retry loads only the others.
LEDGER = "load_runs"
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("dag_run_id", T.StringType()),
        T.StructField("sf_object", T.StringType()),
        T.StructField("loaded_rows", T.LongType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class Run:
    """One scheduled run: its wall-clock time and its run id."""

    time: dt.datetime
    run_id: str


@dataclass
class LoadResult:
    sf_object: str
    batch_rows: int = 0
    batch_max: dt.datetime | None = None
    watermark: dt.datetime | None = None
    skipped_fields: list[str] = field(default_factory=list)
    raw_path: str | None = None
    error: str | None = None


def extract_batch(
    source: DataFrame,
    spec: ObjectSpec,
    watermark: dt.datetime | None,
    run: Run,
    lookback: dt.timedelta = exports.DEFAULT_LOOKBACK,
) -> tuple[DataFrame, list[str]]:
    """The raw-layer rows of one load and the contract fields the source lacks.

    Field selection runs on the schema alone and fails before any row is
    read when a required field is missing.
    """
    curated, skipped = exports.curated_scan(source, spec)
    window = exports.incremental_scan(curated, exports.stamp_instant(spec), exports.overlap_bound(watermark, lookback))
    batch = exports.audit_stamp(exports.conform_to_raw(window, spec), run.time, run.run_id)
    return batch, skipped


def erased_table(spec: ObjectSpec) -> str:
    """Name of the table that keeps which records of an object were erased, and as of when."""
    return f"erased_{spec.raw_table.removeprefix('raw_')}"


def without_erased(store: TableStore, spec: ObjectSpec, rows: DataFrame) -> DataFrame:
    """Raw rows but for versions of erased records from before their erasure; later versions are a restored record."""
    erased = store.read(erased_table(spec))
    if erased is None:
        return rows
    erased = erased.select(F.col("record_id").alias("_erased"), F.col("deleted_at").alias("_until"))
    stamp = exports.stamp_instant(spec)
    gone = (F.col(spec.key) == F.col("_erased")) & (stamp.isNull() | F.coalesce(stamp <= F.col("_until"), F.lit(False)))
    return rows.join(erased, gone, "left_anti")


def write_raw(store: TableStore, spec: ObjectSpec, batch: DataFrame, batch_keys: int) -> str | None:
    """Replace the batch's keys in the raw table, rewriting only the buckets that hold them.

    Versions of erased records don't land again; None if nothing else is in the batch.
    """
    if store.has(erased_table(spec)):
        batch = without_erased(store, spec, batch).checkpoint(eager=True)
        if batch.isEmpty():
            return None

    def merge(target: DataFrame) -> DataFrame:
        return replace_by_key(target, batch, [spec.key], batch_key_count=batch_keys)

    return store.upsert(spec.raw_table, spec.key, batch, merge)


def ingest_object(
    store: TableStore,
    source: DataFrame,
    spec: ObjectSpec,
    run: Run,
    *,
    lookback: dt.timedelta = exports.DEFAULT_LOOKBACK,
    monotonic: bool = False,
    commit_watermark: bool = True,
) -> LoadResult:
    """The whole load of one object.

    1. read the stored mark; 2. pick the changes after the overlap bound and
    render them as raw text; 3. checkpoint the batch, so the rows written and
    the mark computed from them are the same rows even if the source moves;
    4. upsert the raw table by ``Id``; 5. only then store the new mark.
    An empty batch writes no data (a missing raw table is still created with
    its full schema) and leaves the mark where it was.
    ``commit_watermark=False`` stops after step 4, as a crash there would.
    """
    spark = source.sparkSession
    session.ensure_checkpoint_dir(spark)
    state = store.read(WATERMARKS, wm.WATERMARK_SCHEMA)
    current = wm.stored_watermark(state, spec.sf_object)
    batch, skipped = extract_batch(source, spec, current, run, lookback)
    batch = batch.checkpoint(eager=True)
    stats = batch.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(spec.key).alias("keys"),
        F.unix_micros(F.max(exports.stamp_instant(spec))).alias("batch_max"),
    ).first()
    result = LoadResult(spec.sf_object, stats["rows"], wm.instant(stats["batch_max"]), skipped_fields=skipped)
    if stats["rows"] > 0:
        result.raw_path = write_raw(store, spec, batch, stats["keys"])
    elif not store.has(spec.raw_table):
        result.raw_path = store.write(spec.raw_table, spark.createDataFrame([], spec.raw_schema()))
    result.watermark = wm.next_watermark(result.batch_max, current, run.time, monotonic=monotonic)
    if commit_watermark:
        commit_watermark_row(store, spec.sf_object, result.watermark, run.time)
    return result


# Loads of different objects may run concurrently in one application; their
# marks share one state table, so its read-modify-write is serialised.
_STATE_LOCK = threading.Lock()


def commit_watermark_row(store: TableStore, sf_object: str, value: dt.datetime, now: dt.datetime) -> None:
    """Write the state table with ``sf_object``'s mark set, keeping other rows."""
    with _STATE_LOCK:
        state = store.read(WATERMARKS, wm.WATERMARK_SCHEMA)
        store.write(WATERMARKS, wm.upsert_watermark(state, sf_object, value, now))


def extraction_run(
    store: TableStore,
    sources: dict[str, DataFrame],
    run: Run,
    objects: tuple[ObjectSpec, ...] = OBJECTS,
    parallel: bool = True,
    **options,
) -> list[LoadResult]:
    """Load every object under one run; one object's failure does not stop
    the others, and its mark stays where it was.

    With ``parallel`` the objects load as concurrent Spark jobs from one
    application, sharing the cluster; results come back in object order.
    """

    def load_one(spec: ObjectSpec) -> LoadResult:
        try:
            return ingest_object(store, sources[spec.sf_object], spec, run, **options)
        except Exception as exc:  # each object commits or fails on its own
            return LoadResult(spec.sf_object, error=f"{type(exc).__name__}: {exc}")

    with ThreadPoolExecutor(max_workers=len(objects) if parallel and objects else 1) as pool:
        results = list(pool.map(load_one, objects))
    finished = [(run.run_id, r.sf_object, r.batch_rows, run.time) for r in results if r.error is None]
    if finished:
        ledger = store.read(LEDGER, LEDGER_SCHEMA)
        store.write(LEDGER, ledger.union(store.spark.createDataFrame(finished, LEDGER_SCHEMA)))
    return results


def raise_failed(results: list[LoadResult]) -> None:
    """Report a run as failed, naming its objects, if any of its loads failed."""
    if failed := [f"{r.sf_object}: {r.error}" for r in results if r.error]:
        raise RuntimeError("loads failed: " + "; ".join(failed))


def retry_run(store: TableStore, sources: dict[str, DataFrame], run: Run, **options) -> list[LoadResult]:
    """Load the objects that no run with this id has finished; nothing of the others is read or written."""
    ledger = store.read(LEDGER, LEDGER_SCHEMA).where(F.col("dag_run_id") == run.run_id)
    finished = {r[0] for r in ledger.select("sf_object").distinct().collect()}
    return extraction_run(store, sources, run, tuple(s for s in OBJECTS if s.sf_object not in finished), **options)


def load_report(store: TableStore, run_id: str) -> DataFrame:
    """Rows each object loaded under a run, next to its mark."""
    ledger = store.read(LEDGER, LEDGER_SCHEMA).where(F.col("dag_run_id") == run_id)
    latest = ledger.groupBy("sf_object").agg(F.max_by("loaded_rows", "finished_at").alias("loaded_rows"))
    return latest.join(store.read(WATERMARKS), "sf_object").select("sf_object", "loaded_rows", "last_systemmodstamp", "updated_at")


# ------------------------------------------------------------------ refresh

# Models in build order with the models they read.
MODEL_PARENTS: dict[str, tuple[str, ...]] = {
    "stg_accounts": (),
    "stg_contacts": (),
    "stg_opportunities": (),
    "current_accounts": ("stg_accounts",),
    "current_contacts": ("stg_contacts",),
    "current_opportunities": ("stg_opportunities",),
    "dim_accounts": ("current_accounts",),
    "fct_opportunities": ("current_opportunities", "dim_accounts"),
    "history_snapshot": ("fct_opportunities",),
}

# Tables a check reads beyond its own model.
CHECK_READS = {
    ("relationships_account_id", "current_opportunities"): ("current_accounts",),
    ("relationships_account_id", "fct_opportunities"): ("dim_accounts",),
}

#: The current-state table of each source object.
CURRENT_MODELS = {ACCOUNT: mdl.CURRENT_ACCOUNTS, CONTACT: mdl.CURRENT_CONTACTS, OPPORTUNITY: mdl.CURRENT_OPPORTUNITIES}

HISTORY = "history_snapshot"
#: Snapshots taken before this store existed, in its base folder.
LANDED_HISTORY = "opportunity_snapshots"
PIPELINE = "crm_warehouse_refresh"


def write_history_day(store: TableStore, fct: DataFrame, as_of: dt.date) -> DataFrame:
    """Upsert the fact, dated ``as_of``, into the partitioned history.

    Only ``as_of``'s partition is read (partition pruning) and rewritten
    (dynamic overwrite); the merged rows are checkpointed first, because a
    partition cannot be overwritten by a plan that is still reading it.
    """
    session.ensure_checkpoint_dir(store.spark)
    schema = history_schema()
    stored = store.read_partitioned(HISTORY, schema)
    new_rows = stamp_snapshot(fct, as_of, SNAPSHOT_COLUMNS, "snapshot_date").checkpoint(eager=True)
    day = stored.where(F.col("snapshot_date") == F.lit(as_of))
    merged = upsert_snapshot_day(day, new_rows, ["opportunity_id", "snapshot_date"]).checkpoint(eager=True)
    store.overwrite_partitions(HISTORY, merged, "snapshot_date")
    return store.read_partitioned(HISTORY, schema)


def history_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("opportunity_id", T.StringType()),
            T.StructField("stage_name", T.StringType()),
            T.StructField("amount", T.DecimalType(38, 9)),
            T.StructField("probability", T.DecimalType(38, 9)),
            T.StructField("close_date", T.DateType()),
            T.StructField("source_last_modified_at", T.TimestampType()),
            T.StructField("snapshot_date", T.DateType()),
        ]
    )


def seed_history(store: TableStore, history: DataFrame) -> None:
    """Lay an existing snapshot history into the store, partitioned by day.

    Only a seed that Spark has committed counts, so the run after a crash
    seeds again.
    """
    if not store.has_partitioned(HISTORY):
        columns = [f.name for f in history_schema()]
        store.overwrite_partitions(HISTORY, history.select(*columns), "snapshot_date")


@dataclass
class RefreshResult:
    ran: bool
    gate: dict
    report: list[tuple]
    marker_recorded: bool = False


#: Loads this much older than the last refresh are merged once more, in case they ended after it began.
LOAD_MARGIN = dt.timedelta(days=1)


def recent_loads(raw: DataFrame, since: dt.datetime | None) -> DataFrame:
    """Raw rows that a merge can still learn from: those loaded about ``since`` or later.

    Parquet skips files whose rows were all loaded before.  Rows without a load
    time may be from any load and stay in.
    """
    if since is None:
        return raw
    return raw.where(F.col("extracted_at").isNull() | (F.col("extracted_at") >= F.lit(since - LOAD_MARGIN)))


def refresh_warehouse(store: TableStore, run: Run, *, pipeline: str = PIPELINE, quarantine: bool = False) -> RefreshResult:
    """The gated transformation run.

    Gate on the newest raw load; build staging views, current state, the
    dimension, the fact and the day's snapshot in dependency order; run each
    model's checks right after writing it; skip every model downstream of a
    failed error check; record the gate-time marker only if no error check
    failed.  Snapshots landed in the base folder are taken over first.

    Current-state tables merge the loads since the last refresh when the store
    already holds them and are built from scratch otherwise.  With
    ``quarantine``, records that would fail an error check are set aside first
    and all models are built from the rest; an opportunity may be fit for use
    again once its account has arrived, so nothing is merged then.
    """
    spark = store.spark
    raws = {
        "raw_accounts": store.read(ACCOUNT.raw_table, ACCOUNT.raw_schema()),
        "raw_contacts": store.read(CONTACT.raw_table, CONTACT.raw_schema()),
        "raw_opportunities": store.read(OPPORTUNITY.raw_table, OPPORTUNITY.raw_schema()),
    }
    marker = wm.latest_raw_marker(*raws.values())
    state = store.read(MARKERS, wm.MARKER_SCHEMA)
    gate = wm.freshness_gate(marker, state, pipeline).first().asDict()
    if not gate["should_run"]:
        return RefreshResult(False, gate, [])
    landed = store.read(LANDED_HISTORY, history_schema())
    if quarantine:
        remaining = set_aside(store, {**raws, LANDED_HISTORY: landed})
        landed = remaining.pop(LANDED_HISTORY)
        raws = remaining
    if store.has(LANDED_HISTORY):
        seed_history(store, landed)

    def merged(model: Callable[..., DataFrame], staging: Callable[[DataFrame], DataFrame], table: str, raw: str) -> DataFrame:
        target = None if quarantine else store.read(table)
        loads = raws[raw] if target is None else recent_loads(raws[raw], gate["stored_marker"])
        return model(staging(loads), target)

    built: dict[str, DataFrame] = dict(raws)
    failed_error: set[str] = set()
    skipped: set[str] = set()
    report: list[tuple] = []
    all_checks = chk.all_checks(run.time)

    def run_checks(model: str) -> None:
        """All runnable checks of ``model`` as one Spark job."""
        runnable = []
        for c in all_checks:
            if c.model != model:
                continue
            reads = CHECK_READS.get((c.name, c.model), ())
            if model in skipped or any(r in skipped for r in reads):
                report.append((c.name, c.model, c.severity, None, "skipped"))
            else:
                runnable.append(c)
        if not runnable:
            return
        rows = chk.union_all(chk.count_row(c, built) for c in runnable).collect()
        for r in rows:
            if r["failures"] and r["severity"] == chk.ERROR:
                failed_error.add(model)
            report.append((r["check_name"], r["model"], r["severity"], r["failures"], r["status"]))

    run_checks("raw_opportunities")
    builders = {
        "stg_accounts": lambda: mdl.stg_accounts(built["raw_accounts"]),
        "stg_contacts": lambda: mdl.stg_contacts(built["raw_contacts"]),
        "stg_opportunities": lambda: mdl.stg_opportunities(built["raw_opportunities"]),
        "current_accounts": lambda: merged(mdl.current_accounts, mdl.stg_accounts, "current_accounts", "raw_accounts"),
        "current_contacts": lambda: merged(mdl.current_contacts, mdl.stg_contacts, "current_contacts", "raw_contacts"),
        "current_opportunities": lambda: merged(
            mdl.current_opportunities, mdl.stg_opportunities, "current_opportunities", "raw_opportunities"
        ),
        "dim_accounts": lambda: mdl.dim_accounts(built["current_accounts"]),
        "fct_opportunities": lambda: mdl.fct_opportunities(built["current_opportunities"], built["dim_accounts"]),
    }
    for model, parents in MODEL_PARENTS.items():
        if any(p in skipped or p in failed_error for p in parents):
            skipped.add(model)
        elif model.startswith("stg_"):
            built[model] = builders[model]()
        elif model == HISTORY:
            built[model] = write_history_day(store, built["fct_opportunities"], run.time.date())
        else:
            store.write(model, builders[model]())
            built[model] = store.read(model)
        run_checks(model)

    recorded = False
    if not failed_error:
        store.write(MARKERS, wm.record_marker(state, pipeline, gate["latest_raw_marker"], run.time))
        recorded = True
    order = {(c.name, c.model): i for i, c in enumerate(all_checks)}
    report.sort(key=lambda r: order[(r[0], r[1])])
    return RefreshResult(True, gate, report, recorded)


def rebuild_current_state(store: TableStore) -> None:
    """Replace current state, dimension and fact by new builds from every raw row, whatever they held before.

    Deletes take effect: an entity whose newest version is deleted is gone.  The
    snapshot history stays.
    """
    for spec, model in CURRENT_MODELS.items():
        staged = model.staging.apply(store.read(spec.raw_table, spec.raw_schema()))
        store.write(model.name, model.build(staged, propagate_deletes=True))
    store.write("dim_accounts", mdl.dim_accounts(store.read("current_accounts")))
    store.write("fct_opportunities", mdl.fct_opportunities(store.read("current_opportunities"), store.read("dim_accounts")))
