"""Batch high-water marks and the refresh gate.

These are load-bookkeeping marks kept in small keyed state tables, unrelated
to Structured Streaming's event-time watermarks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.upsert import replace_by_key

WATERMARK_SCHEMA = T.StructType(
    [
        T.StructField("sf_object", T.StringType(), False),
        T.StructField("last_systemmodstamp", T.TimestampType(), False),
        T.StructField("updated_at", T.TimestampType(), False),
    ]
)
MARKER_SCHEMA = T.StructType(
    [
        T.StructField("pipeline_name", T.StringType(), False),
        T.StructField("last_raw_marker", T.TimestampType(), True),
        T.StructField("updated_at", T.TimestampType(), False),
    ]
)


def _ts(value) -> Column:
    return F.lit(value).cast(T.TimestampType())


def instant(micros: int | None) -> dt.datetime | None:
    """A time fetched as microseconds since 1970.

    Timestamps fetched as such arrive in the local time of the machine that
    asks, without saying so.
    """
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def stored_watermark(state: DataFrame, sf_object: str) -> dt.datetime | None:
    """The stored mark of one object (one row of a tiny table), or None."""
    newest = F.unix_micros(F.max("last_systemmodstamp"))
    return instant(state.where(F.col("sf_object") == sf_object).agg(newest).first()[0])


def next_watermark(
    batch_max: dt.datetime | None,
    current: dt.datetime | None,
    now: dt.datetime,
    *,
    monotonic: bool = False,
) -> dt.datetime:
    """The mark to store after a batch.

    By default the batch's newest stamp wins even when it is older than the
    current mark (the mark can move backwards); an empty batch keeps the
    current mark, and with neither the mark is ``now``.  ``monotonic=True``
    keeps the later of the two.
    """
    if monotonic:
        candidates = [v for v in (batch_max, current) if v is not None]
        return max(candidates) if candidates else now
    if batch_max is not None:
        return batch_max
    if current is not None:
        return current
    return now


def next_watermark_column(batch_max: Column, current: Column, now: dt.datetime, *, monotonic: bool = False) -> Column:
    """``next_watermark`` as a column expression over per-object rows."""
    if monotonic:
        return F.coalesce(F.greatest(batch_max, current), _ts(now))
    return F.coalesce(batch_max, current, _ts(now))


def upsert_watermark(state: DataFrame, sf_object: str, value: dt.datetime, now: dt.datetime) -> DataFrame:
    """``state`` with the row of ``sf_object`` set to ``value`` (inserted if new)."""
    spark = state.sparkSession
    row = spark.createDataFrame([(sf_object, value, now)], WATERMARK_SCHEMA)
    return replace_by_key(state.select(*WATERMARK_SCHEMA.names), row, ["sf_object"], batch_key_count=1)


def latest_raw_marker(*tables: DataFrame, column: str = "extracted_at") -> DataFrame:
    """One row: the newest load time over all ``tables`` (NULL if all are empty).

    Each table contributes its own maximum, so only one row per table meets
    in the final aggregate.
    """
    maxima = [t.agg(F.max(column).alias("m")) for t in tables]
    union = maxima[0]
    for m in maxima[1:]:
        union = union.unionByName(m)
    return union.agg(F.max("m").alias("latest_raw_marker"))


def should_run(latest: Column, stored: Column) -> Column:
    """False without any load; true when never refreshed; else strictly newer."""
    return (
        F.when(latest.isNull(), F.lit(False))
        .when(stored.isNull(), F.lit(True))
        .otherwise(latest > stored)
    )


def freshness_gate(marker: DataFrame, state: DataFrame, pipeline: str) -> DataFrame:
    """One row deciding whether ``pipeline`` has new loads to process."""
    stored = state.where(F.col("pipeline_name") == pipeline).agg(F.max("last_raw_marker").alias("stored_marker"))
    latest = marker.select(F.lit(pipeline).alias("pipeline_name"), "latest_raw_marker")
    return latest.join(
        stored.withColumn("pipeline_name", F.lit(pipeline)), on="pipeline_name", how="left"
    ).select(
        "pipeline_name",
        "latest_raw_marker",
        "stored_marker",
        should_run(F.col("latest_raw_marker"), F.col("stored_marker")).alias("should_run"),
    )


def record_marker(
    state: DataFrame, pipeline: str, marker: dt.datetime | None, now: dt.datetime
) -> DataFrame:
    """``state`` after a successful refresh that gated on ``marker``.

    Without a marker nothing changes.
    """
    if marker is None:
        return state.select(*MARKER_SCHEMA.names)
    spark: SparkSession = state.sparkSession
    row = spark.createDataFrame([(pipeline, marker, now)], MARKER_SCHEMA)
    return replace_by_key(state.select(*MARKER_SCHEMA.names), row, ["pipeline_name"], batch_key_count=1)
