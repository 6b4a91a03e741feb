"""Data-quality checks.  Each returns the violating rows; none means pass."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value held by more than one row, with its count.

    The count is a partial aggregate, so a value held by a third of the rows
    is combined on every map task before the shuffle.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no parent ``field``."""
    parents = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(parents, on=column, how="left_anti")


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """One row per distinct value outside ``values``, with its count; NULL passes."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is below zero; NULL and zero pass."""
    return df.where(F.col(column) < 0)


def check_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key combinations held by more than one row; NULL keys group together."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("record_count")).where(F.col("record_count") > 1)


def populated_text(c: str):
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def cast_failure(pairs: DataFrame, raw_column: str, typed_column: str) -> DataFrame:
    """One row: populated raw text, populated typed values and the failure share.

    ``pairs`` holds each raw value next to its typed value (a staging
    projection keeps one row per raw row), so both counts come from one scan.
    The share is ``1 - typed / raw``, or 0 when nothing is populated.
    """
    return pairs.agg(
        F.count_if(populated_text(raw_column)).alias("raw_populated"),
        F.count(F.col(typed_column)).alias("typed_populated"),
    ).select(
        "raw_populated",
        "typed_populated",
        F.when(F.col("raw_populated") == 0, F.lit(0.0))
        .otherwise(1 - F.col("typed_populated").cast("double") / F.col("raw_populated").cast("double"))
        .alias("failure_ratio"),
    )


def check_cast_failure(
    pairs: DataFrame, raw_column: str, typed_column: str, threshold: tuple[int, int] = (5, 100)
) -> DataFrame:
    """The cast-failure row when the failure share is strictly above
    ``threshold`` (a fraction ``num/den``).

    The comparison runs on integers, ``(raw - typed) * den > raw * num``, so
    5 failures in 100 is exactly 0.05 and passes, which a double
    ``1 - 95/100`` would not.
    """
    num, den = threshold
    failed = F.col("raw_populated") - F.col("typed_populated")
    return cast_failure(pairs, raw_column, typed_column).where(
        (F.col("raw_populated") > 0) & (failed * F.lit(den) > F.col("raw_populated") * F.lit(num))
    )


def check_freshness(df: DataFrame, column: str, now: dt.datetime, max_age: dt.timedelta) -> DataFrame:
    """One row with the newest ``column`` when it is NULL or strictly older than
    ``now - max_age``; exactly ``max_age`` old passes."""
    cutoff = F.lit(now).cast("timestamp") - F.lit(max_age)
    newest = df.agg(F.max(column).alias(f"max_{column}"))
    m = F.col(f"max_{column}")
    return newest.where(m.isNull() | (m < cutoff))


def check_daily_volume(daily: DataFrame, count_column: str) -> DataFrame:
    """Days whose count is zero.  Counts of present days are never zero, so
    this only fires on gap-filled input."""
    return daily.where(F.col(count_column) == 0)
