"""Streaming ingestion over several export files, with a restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.sources import exports
from tidemark.sources.contracts import OPPORTUNITY
from tidemark.sources.store import TableStore
from tidemark.sources.tables import load
from tidemark.streaming.current_state import TABLE, stream_current_state
from tidemark.streaming.ingest import stream_ingest


def split_feed(spark, feed, folder, parts):
    """The export cut into ``parts`` files by row number, as separate drops."""
    numbered = feed.withColumn("_n", F.row_number().over(Window.orderBy("Id", "SystemModstamp")) % parts)
    for i in range(parts):
        numbered.where(F.col("_n") == i).drop("_n").coalesce(1).write.parquet(f"{folder}/drop-{i:03d}")


def test_stream_keeps_newest_version_per_id_and_survives_restart(spark, scratch, sf0001):
    feed = load(spark, sf0001, "opportunity_feed")
    drops = f"{scratch}/drops"
    split_feed(spark, feed, drops, 4)
    store = TableStore(spark, f"{scratch}/store", base_dir=sf0001)
    checkpoint = f"{scratch}/ckpt"
    stream_ingest(spark, store, OPPORTUNITY, f"{drops}/*", checkpoint, schema=feed.schema, max_files_per_trigger=1)
    first = store.read(OPPORTUNITY.raw_table)
    # A restart on the same checkpoint finds nothing new and changes nothing.
    stream_ingest(spark, store, OPPORTUNITY, f"{drops}/*", checkpoint, schema=feed.schema, max_files_per_trigger=1)
    second = store.read(OPPORTUNITY.raw_table)
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect()))

    state = load(spark, sf0001, "sync_watermarks")
    mark = state.where(F.col("sf_object") == "Opportunity").first()[1].replace(tzinfo=dt.timezone.utc)
    bound = exports.overlap_bound(mark)
    stamp = exports.stamp_instant(OPPORTUNITY)
    kept = feed.where(stamp > F.lit(bound))
    newest = kept.groupBy("Id").agg(F.max(stamp).alias("newest"))
    written = first.where(F.col("dag_run_id").startswith("stream__"))
    assert written.count() == written.select("Id").distinct().count() == newest.count()
    joined = written.select("Id", stamp.alias("got")).join(newest, "Id")
    assert joined.where(F.col("got") != F.col("newest")).count() == 0
    untouched = load(spark, sf0001, OPPORTUNITY.raw_table).join(newest, "Id", "left_anti")
    assert first.where(~F.col("dag_run_id").startswith("stream__") | F.col("dag_run_id").isNull()).count() == untouched.count()
    final_mark = store.read("sync_watermarks").where(F.col("sf_object") == "Opportunity").first()[1]
    assert final_mark == kept.agg(F.max(stamp)).first()[0]


def test_streamed_current_state_equals_batch_build(spark, scratch, sf0001):
    from tidemark.plans import reports

    store = TableStore(spark, f"{scratch}/store", base_dir=None)
    raw = f"{sf0001}/raw_opportunities*.parquet"
    stream_current_state(spark, store, raw, f"{scratch}/ckpt")
    streamed = store.read(TABLE)
    batch = reports.current_opportunities(spark, sf0001)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_restart_between_drops_gives_the_same_rows(spark, scratch, sf0001):
    feed = load(spark, sf0001, "opportunity_feed")
    all_drops = f"{scratch}/all"
    split_feed(spark, feed, all_drops, 4)

    # Uninterrupted: every drop present from the start.
    whole = TableStore(spark, f"{scratch}/whole", base_dir=sf0001)
    stream_ingest(spark, whole, OPPORTUNITY, f"{all_drops}/*", f"{scratch}/ckpt-whole", schema=feed.schema,
                  max_files_per_trigger=1)

    # Interrupted: two drops, a stop, then the other two arrive and the
    # stream restarts on the same checkpoint.
    landing = f"{scratch}/landing"
    for i in (0, 1):
        spark.read.parquet(f"{all_drops}/drop-{i:03d}").coalesce(1).write.parquet(f"{landing}/drop-{i:03d}")
    parts = TableStore(spark, f"{scratch}/parts", base_dir=sf0001)
    stream_ingest(spark, parts, OPPORTUNITY, f"{landing}/*", f"{scratch}/ckpt-parts", schema=feed.schema,
                  max_files_per_trigger=1)
    for i in (2, 3):
        spark.read.parquet(f"{all_drops}/drop-{i:03d}").coalesce(1).write.parquet(f"{landing}/drop-{i:03d}")
    stream_ingest(spark, parts, OPPORTUNITY, f"{landing}/*", f"{scratch}/ckpt-parts", schema=feed.schema,
                  max_files_per_trigger=1)

    def visible(store):
        df = store.read(OPPORTUNITY.raw_table).drop("extracted_at", "dag_run_id")
        return sorted(map(str, df.collect()))

    a, b = visible(whole), visible(parts)
    if a != b:
        # Versions tied on the newest stamp may resolve either way.
        stamp = exports.stamp_instant(OPPORTUNITY)
        ties = feed.groupBy("Id", stamp.alias("s")).count().where("count > 1").select("Id").distinct()
        tied = {r["Id"] for r in ties.collect()}
        a = [r for r in a if not any(t in r for t in tied)]
        b = [r for r in b if not any(t in r for t in tied)]
    assert a == b
