"""Opportunity current state maintained from raw loads read as a stream.

Each micro-batch of raw rows is typed, deleted rows are dropped, and what is
left competes with the stored rows: the newest version per key stays.  Files
may arrive in any order, since a row is only ever compared with its own key,
and applying one twice changes nothing.  The result is that of one build over
all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import session
from tidemark.operators.current_state import latest_per_key
from tidemark.plans import models
from tidemark.sources.store import TableStore

TABLE = "current_opportunities"


def merge_raw_batch(store: TableStore, raw_batch: DataFrame) -> None:
    fresh = models.current_opportunities(models.stg_opportunities(raw_batch))
    stored = store.read(TABLE)
    if stored is not None:
        model = models.CURRENT_OPPORTUNITIES
        fresh = latest_per_key(stored.unionByName(fresh), [model.key], model.order)
    store.write(TABLE, fresh)


def stream_current_state(spark: SparkSession, store: TableStore, raw_path: str, checkpoint: str, *, schema=None):
    """Process every raw file under ``raw_path`` into the stored current state."""
    session.ensure_checkpoint_dir(spark)
    schema = schema or spark.read.parquet(raw_path).schema
    source = spark.readStream.schema(schema).parquet(raw_path)
    query = (
        source.writeStream.foreachBatch(lambda batch, _epoch: merge_raw_batch(store, batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
