"""Keyed replacement of rows: the delete+insert upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Batches with at most this many distinct keys ship their key set to every
# task instead of shuffling the (much larger) target.
BROADCAST_KEY_LIMIT = 2_000_000


def replace_by_key(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    batch_key_count: int | None = None,
    broadcast_key_limit: int = BROADCAST_KEY_LIMIT,
) -> DataFrame:
    """Target rows whose key is in no batch row, followed by the whole batch.

    This is the delete+insert upsert: the batch wins whatever its stamps, it
    is not deduplicated (two batch rows with one key both land), and NULL keys
    never match, so NULL-keyed rows accumulate.  Replaying the same batch
    gives the same table.

    The anti-join carries only the batch's distinct keys.  When the caller
    knows that count (a materialised batch) and it is within
    ``broadcast_key_limit``, the key set is broadcast, so the target streams
    through without a shuffle; otherwise both sides shuffle on the key.  Beyond
    the limit a task looks its share of the target up in its share of the keys:
    it holds keys alone, where a sort would hold whole target rows.
    """
    keys = list(keys)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    batch_keys = batch.select(*keys).where(not_null).distinct()
    if batch_key_count is not None:
        batch_keys = batch_keys.hint("broadcast" if batch_key_count <= broadcast_key_limit else "shuffle_hash")
    kept = target.join(batch_keys, on=keys, how="left_anti")
    return kept.unionByName(batch.select(*target.columns))
