"""Current state per entity: soft-delete filter, top-1 ranking and merge."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidemark.operators.upsert import replace_by_key

RANK_COLUMN = "row_priority"

# Cutoff used when the target holds no stamp at all.
EARLIEST_STAMP = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)


def drop_soft_deleted(df: DataFrame, flag: str = "is_deleted") -> DataFrame:
    """Keep rows whose delete flag is false or NULL."""
    return df.where(~F.coalesce(F.col(flag), F.lit(False)))


def recency_order(stamp: str, loaded: str, tiebreak: Sequence[str] = ()) -> list[Column]:
    """Newest change first (NULL stamps last); among equal stamps the latest
    load, where a row without a load time ranks first; then ``tiebreak``
    columns ascending so that full ties resolve the same way every run."""
    return [
        F.col(stamp).desc_nulls_last(),
        F.col(loaded).desc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in tiebreak],
    ]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str = RANK_COLUMN
) -> DataFrame:
    """The first row per key under ``order``, with ``rank_col`` (always 1).

    All NULL keys form one group.  The filter sits right on the window, so
    Spark plans a partial top-1 before the shuffle: a key with millions of
    versions sends at most one row per input partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w).cast(T.LongType()))
        .where(F.col(rank_col) == 1)
    )


def table_max(df: DataFrame, stamp: str) -> Column:
    """``max(stamp)`` of ``df`` as a scalar subquery, evaluated once."""
    return df.agg(F.max(stamp)).scalar()


def since_target_max(
    df: DataFrame, target: DataFrame, stamp: str, lookback: dt.timedelta | None = None
) -> DataFrame:
    """Rows at or after the target's newest stamp (minus ``lookback``).

    An empty target gives 1900-01-01.  NULL stamps never pass, so they only
    land on a first build.
    """
    cutoff = F.coalesce(table_max(target, stamp), F.lit(EARLIEST_STAMP))
    if lookback:
        cutoff = cutoff - F.lit(lookback)
    return df.where(F.col(stamp) >= cutoff)


def sync_columns(target: DataFrame, delta: DataFrame) -> DataFrame:
    """Project ``target`` onto ``delta``'s schema.

    Columns the delta gained are added as typed NULLs, columns it lost are
    dropped and changed types are cast, so the two can be unioned.
    """
    have = set(target.columns)
    return target.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in delta.schema.fields
        ]
    )


def incremental_merge(
    staged: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str],
    *,
    stamp: str = "systemmodstamp",
    flag: str = "is_deleted",
    target: DataFrame | None = None,
    lookback: dt.timedelta | None = None,
    propagate_deletes: bool = False,
) -> DataFrame:
    """Build (``target=None``) or incrementally maintain a current-state table.

    Default behaviour: deleted rows are removed before ranking, so an older
    live version can win; on an incremental run only rows at or after the
    target's newest stamp take part, and each winner replaces the target row
    with its key while keys absent from the delta are kept.

    ``propagate_deletes=True`` ranks first and then removes keys whose newest
    version is deleted, also from the target.  ``lookback`` widens the
    incremental cutoff so late versions still land.
    """
    delta = staged if propagate_deletes else drop_soft_deleted(staged, flag)
    if target is not None:
        delta = since_target_max(delta, target, stamp, lookback)
    winners = latest_per_key(delta, keys, order)
    live = drop_soft_deleted(winners, flag) if propagate_deletes else winners
    out_cols = [*columns, RANK_COLUMN]
    live = live.select(*out_cols)
    if target is None:
        return live
    aligned = sync_columns(target, live)
    if propagate_deletes:
        untouched = aligned.join(winners.select(*keys).distinct(), on=list(keys), how="left_anti")
        return untouched.unionByName(live)
    return replace_by_key(aligned, live, keys)
