"""Reading source exports: field selection and the incremental window."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.casts import text_to_utc
from tidemark.functions.render import as_raw_text
from tidemark.operators.ordering import global_row_number
from tidemark.sources.contracts import EXTRACTED_AT, REQUIRED_FIELDS, RUN_ID, ObjectSpec

# Default overlap re-read before the stored high-water mark, to catch
# changes committed late at the source.
DEFAULT_LOOKBACK = dt.timedelta(minutes=10)

# Source envelope column that carries record metadata, never data.
ENVELOPE = "attributes"


class MissingRequiredFields(ValueError):
    """The source lacks a field every load needs."""


def select_fields(available: Sequence[str], spec: ObjectSpec) -> tuple[list[str], list[str]]:
    """Contract fields the source offers (in contract order) and those it lacks.

    Names match exactly, case included.  Raises before any row is read if
    ``Id`` or ``SystemModstamp`` is missing.
    """
    have = set(available)
    missing = [f for f in REQUIRED_FIELDS if f not in have]
    if missing:
        raise MissingRequiredFields(f"{spec.sf_object} source lacks required fields: {', '.join(missing)}")
    selected = [f for f in spec.fields if f in have]
    skipped = [f for f in spec.fields if f not in have]
    return selected, skipped


def field_selection_report(spark: SparkSession, sources: dict[ObjectSpec, DataFrame]) -> DataFrame:
    """Per object and contract field: its 1-based position and whether the
    source offers it.  Only schemas are read."""
    rows = []
    for spec, src in sources.items():
        select_fields(src.columns, spec)
        have = set(src.columns)
        rows += [(spec.sf_object, i + 1, f, f in have) for i, f in enumerate(spec.fields)]
    schema = "sf_object string, field_position int, field_name string, selected boolean"
    return spark.createDataFrame(rows, schema)


def curated_scan(src: DataFrame, spec: ObjectSpec) -> tuple[DataFrame, list[str]]:
    """The contract fields the source offers, in contract order, plus the
    list of contract fields it lacks.  Extra columns are never read."""
    selected, skipped = select_fields(src.columns, spec)
    return src.select(*selected), skipped


def overlap_bound(watermark: dt.datetime | None, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> dt.datetime | None:
    """``watermark - lookback`` floored to whole seconds; None without a watermark."""
    if watermark is None:
        return None
    if watermark.tzinfo is None:
        watermark = watermark.replace(tzinfo=dt.timezone.utc)
    return (watermark - lookback).replace(microsecond=0)


def stamp_instant(spec: ObjectSpec) -> Column:
    """The source change stamp as a UTC instant (text may carry any offset)."""
    return text_to_utc(spec.stamp)


def incremental_scan(src: DataFrame, stamp: Column, bound: dt.datetime | None) -> DataFrame:
    """Rows changed strictly after ``bound``; everything without a bound."""
    if bound is None:
        return src
    return src.where(stamp > F.lit(bound))


def clean_records(df: DataFrame) -> DataFrame:
    """Drop the record envelope and turn nested values (structs, maps,
    arrays) into compact JSON text that keeps NULL fields; other columns are
    left as they are."""
    kept = [f for f in df.schema.fields if f.name != ENVELOPE]
    return df.select(
        *[
            (
                F.to_json(F.col(f.name), {"ignoreNullFields": "false"})
                if isinstance(f.dataType, (T.StructType, T.MapType, T.ArrayType))
                else F.col(f.name)
            ).alias(f.name)
            for f in kept
        ]
    )


def ordered_changes(df: DataFrame, stamp: Column, key: str, name: str = "change_order") -> DataFrame:
    """Changes numbered 1..n by stamp, then key: the order a load applies them.

    The numbering is distributed (see ``global_row_number``); rows tying on
    both take consecutive numbers in either order.
    """
    return global_row_number(df.withColumn("_stamp", stamp), [F.col("_stamp"), F.col(key)], name).drop("_stamp")


def conform_to_raw(df: DataFrame, spec: ObjectSpec) -> DataFrame:
    """The batch as raw-layer text: every contract field in contract order.

    Fields the source lacks become NULL text, other columns (the envelope
    included) are dropped, and typed values render as text the typing layer
    reads back: booleans ``true``/``false``, numbers plain decimal text,
    nested values JSON.
    """
    types = {f.name: f.dataType for f in df.schema.fields if f.name != ENVELOPE}
    return df.select(
        *[
            (as_raw_text(F.col(f), types[f]) if f in types else F.lit(None).cast(T.StringType())).alias(f)
            for f in spec.fields
        ]
    )


def audit_stamp(df: DataFrame, extracted_at: dt.datetime, run_id: str) -> DataFrame:
    """One load time and one run id for the whole batch."""
    return df.withColumns(
        {EXTRACTED_AT: F.lit(extracted_at).cast(T.TimestampType()), RUN_ID: F.lit(run_id).cast(T.StringType())}
    )
