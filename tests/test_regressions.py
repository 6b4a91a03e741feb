"""Small inputs with results worked out by hand, for faults that lose or distort rows silently."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.casts import text_to_utc
from tidemark.operators import watermarks as wm
from tidemark.plans import analytics, jobs, models
from tidemark.sources.store import TableStore
from tidemark.sources.tables import load
from tidemark.streaming.current_state import TABLE, merge_raw_batch

UTC = dt.timezone.utc


@pytest.fixture(params=["UTC", "Europe/Berlin", "America/New_York"])
def local_zone(request):
    before = os.environ.get("TZ")
    os.environ["TZ"] = request.param
    time.tzset()
    yield request.param
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_stored_marks_do_not_depend_on_the_local_clock(spark, local_zone):
    at = dt.datetime(2026, 2, 14, 2, 5, tzinfo=UTC)
    state = wm.upsert_watermark(spark.createDataFrame([], wm.WATERMARK_SCHEMA), "Account", at, at)
    assert wm.stored_watermark(state, "Account") == at


def test_streamed_state_takes_files_in_any_order(spark, scratch, sf0001):
    raw = load(spark, sf0001, "raw_opportunities")
    whole = models.current_opportunities(models.stg_opportunities(raw)).select("opportunity_id", "systemmodstamp")
    newest_first = [F.col("SystemModstamp") >= "2026-01-20", F.col("SystemModstamp") < "2026-01-20"]
    store = TableStore(spark, f"{scratch}/any-order")
    for part in [*newest_first, F.col("SystemModstamp").isNull(), newest_first[1]]:  # the last file comes twice
        merge_raw_batch(store, raw.where(part))
    streamed = store.read(TABLE).select("opportunity_id", "systemmodstamp")
    assert streamed.exceptAll(whole).isEmpty() and whole.exceptAll(streamed).isEmpty()


def test_weighted_amounts_round_once(spark):
    rows = spark.createDataFrame(
        [(Decimal("1.004999999"), Decimal("100")), (None, Decimal("50"))], "amount decimal(38,9), probability decimal(38,9)"
    )
    assert rows.agg(analytics.weighted_sum()).first()[0] == Decimal("1.00")
    assert [r[0] for r in rows.select(analytics.weighted_amount()).collect()] == [Decimal("1.00"), None]
    huge = spark.createDataFrame([(Decimal(10) ** 20, Decimal("50"))], rows.schema)
    assert huge.agg(analytics.weighted_sum()).first()[0] == Decimal(10) ** 20 / 2


@pytest.mark.parametrize("text", [" 2026-02-13T01:02:03Z ", "2026", "T12:30", "2026-02-13T01:02:03", "2026-02-13"])
def test_text_that_is_no_full_stamp_is_null(spark, text):
    assert spark.createDataFrame([(text,)], "s string").select(text_to_utc("s")).first()[0] is None


def test_landed_history_is_kept_and_a_broken_seed_is_repaired(spark, scratch, sf0001):
    store = TableStore(spark, f"{scratch}/history", base_dir=sf0001)
    landed = store.read(jobs.LANDED_HISTORY)
    # A crash while seeding leaves files without the marker of a finished write.
    landed.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{store.table_dir(jobs.HISTORY)}/v000001"
    )
    assert not store.has_partitioned(jobs.HISTORY)
    jobs.seed_history(store, landed)
    day = dt.date(2026, 3, 1)
    fct = models.Warehouse(*(load(spark, sf0001, t) for t in ("raw_accounts", "raw_contacts", "raw_opportunities"))).fct_opportunities
    history = jobs.write_history_day(store, fct, day)
    assert history.where(F.col("snapshot_date") != day).count() == landed.count()
    assert history.where(F.col("snapshot_date") == day).count() == fct.count()
