"""Daily snapshots: stamp current rows with a date and upsert them by key."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.upsert import replace_by_key


def stamp_snapshot(current: DataFrame, as_of: dt.date, columns: Sequence[str], date_column: str) -> DataFrame:
    """Every current row, dated ``as_of``, in the history's column order."""
    return current.withColumn(date_column, F.lit(as_of)).select(*columns)


def upsert_snapshot_day(
    day_rows: DataFrame, new_rows: DataFrame, keys: Sequence[str], new_row_count: int | None = None
) -> DataFrame:
    """The rows one day's partition holds after the upsert.

    Stored rows whose key pair matches no new pair stay (so a same-day rerun
    keeps keys that have left the source since), matched pairs are replaced
    by the new row, and NULL keys never match.
    """
    return replace_by_key(day_rows, new_rows, keys, batch_key_count=new_row_count)
