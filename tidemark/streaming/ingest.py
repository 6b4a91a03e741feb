"""Streaming ingestion: export files applied to the raw table per micro-batch.

The export folder is read as a file stream; Spark's checkpoint records
which files each micro-batch consumed, so a restart never applies a file
twice.  Each micro-batch is applied with ``foreachBatch``: rows at or before
the overlap bound fixed at start are ignored, the rest render as raw text,
the newest version per ``Id`` wins (within the batch and against rows this
stream wrote earlier), the raw table is upserted by ``Id`` and, last, the
object's mark is set to the newest stamp the stream has written.  Replaying
a micro-batch after a crash recomputes the same winners, so it cannot
duplicate rows.  No streaming state store is needed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session
from tidemark.operators import watermarks as wm
from tidemark.operators.current_state import latest_per_key
from tidemark.plans import jobs
from tidemark.sources import exports
from tidemark.sources.contracts import EXTRACTED_AT, RUN_ID, ObjectSpec
from tidemark.sources.store import TableStore

#: Run ids begin with this and the stream's own id.
STREAM_RUN_PREFIX = "stream__"


def _newest_first(spec: ObjectSpec):
    return [exports.stamp_instant(spec).desc_nulls_last(), F.col(EXTRACTED_AT).desc()]


def apply_micro_batch(
    store: TableStore,
    spec: ObjectSpec,
    batch: DataFrame,
    bound: dt.datetime | None,
    stream: str,
    epoch: int,
    now: dt.datetime,
) -> int:
    """Apply one micro-batch of export rows to the raw table; returns rows kept.

    ``stream`` begins the run id of every row that this stream has written.
    """
    curated, _ = exports.curated_scan(batch, spec)
    window = exports.incremental_scan(curated, exports.stamp_instant(spec), bound)
    rows = exports.audit_stamp(exports.conform_to_raw(window, spec), now, f"{stream}{epoch}").checkpoint(eager=True)
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(spec.key).alias("keys")).first()
    if stats["n"] == 0:
        return 0
    target = store.read(spec.raw_table, spec.raw_schema()).select(*spec.raw_columns)
    # Rows an earlier micro-batch of this stream wrote for the same keys
    # compete with the new ones, so an older file arriving late cannot win.
    earlier = target.where(F.col(RUN_ID).startswith(stream)).join(
        rows.select(spec.key).distinct(), on=spec.key, how="left_semi"
    )
    winners = latest_per_key(rows.unionByName(earlier), [spec.key], _newest_first(spec), "_rank").drop("_rank")
    jobs.write_raw(store, spec, winners.checkpoint(eager=True), stats["keys"])
    written = store.read(spec.raw_table).where(F.col(RUN_ID).startswith(stream))
    newest = wm.instant(written.agg(F.unix_micros(F.max(exports.stamp_instant(spec)))).first()[0])
    if newest is not None:
        jobs.commit_watermark_row(store, spec.sf_object, newest, now)
    return stats["n"]


BOUND_FOLDER = "_start_bound"


def stream_start(
    spark: SparkSession, store: TableStore, spec: ObjectSpec, checkpoint: str, lookback: dt.timedelta
) -> tuple[dt.datetime | None, str]:
    """The overlap bound of this stream and its run-id prefix, fixed when it first started.

    They are kept next to the stream's checkpoint, so a restart uses the same
    bound even though the stream has moved the stored mark since, and knows
    its own rows from those of earlier streams.
    """
    path = f"{checkpoint.rstrip('/')}/{BOUND_FOLDER}"
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")):
        row = spark.read.parquet(path).select(F.unix_micros("bound").alias("bound"), "stream").first()
        return wm.instant(row["bound"]), row["stream"]
    state = store.read(jobs.WATERMARKS, wm.WATERMARK_SCHEMA)
    bound = exports.overlap_bound(wm.stored_watermark(state, spec.sf_object), lookback)
    stream = f"{STREAM_RUN_PREFIX}{uuid.uuid4().hex}__"
    start = spark.createDataFrame([(bound, stream)], "bound timestamp, stream string")
    start.coalesce(1).write.mode("overwrite").parquet(path)
    return bound, stream


def stream_ingest(
    spark: SparkSession,
    store: TableStore,
    spec: ObjectSpec,
    source_path: str,
    checkpoint: str,
    *,
    schema=None,
    max_files_per_trigger: int | None = None,
    lookback: dt.timedelta = exports.DEFAULT_LOOKBACK,
):
    """Start the stream over ``source_path`` and process what is there.

    Runs with ``availableNow`` (every file present now, then stop) and
    returns the finished query.  The overlap bound is fixed when the stream
    first starts, from the mark stored then, and reused on every restart.
    """
    session.ensure_checkpoint_dir(spark)
    schema = schema or spark.read.parquet(source_path).schema
    bound, stream = stream_start(spark, store, spec, checkpoint, lookback)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(source_path)

    def each(batch: DataFrame, epoch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        apply_micro_batch(store, spec, batch, bound, stream, epoch_id, now)

    query = (
        source.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
