"""Numbering rows in a global order without funnelling them into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidemark import session


def global_row_number(df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1..n in ``order``.

    A plain ``row_number()`` over an unpartitioned window moves every row to
    one task.  Instead the rows are range-partitioned on the order (Spark
    samples the keys for the boundaries), numbered inside each range, and
    shifted by the row count of all earlier ranges; only one count per
    range travels to the final step.  The range assignment is checkpointed
    to the shared folder, so a lost executor cannot reshuffle it.
    """
    session.ensure_checkpoint_dir(df.sparkSession)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    # The range boundaries come from a sample; checkpointing pins each row's
    # range so the numbering and the range sizes see the same assignment.
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)).cast(T.LongType())
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range, so this window is tiny.
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), on="_range", how="inner")
        .withColumn(name, (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).cast(T.LongType()))
        .drop("_range", "_local", "_offset")
    )
