"""Setting aside the records that would fail an error check.

One dirty record fails a check, and a failed check stops every model built on
it.  Here such records are moved out of the way first.  The rules run in an
order, since each decides over what the earlier ones left: accounts lose rows
without an id, repeated rows and rows without a change stamp; opportunities that
point to none of the accounts left then go with all their versions, as do those
with a negative amount; the snapshot history keeps one row per opportunity and
day.  Raw tables stay as they are, and every row set aside is stored in full
with its reason.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark import session
from tidemark.functions.casts import safe_boolean, text_to_utc
from tidemark.plans import models
from tidemark.sources.store import TableStore

REASON = "reason"
MISSING_ID = "missing_id"
REPEATED_ID = "repeated_id"
MISSING_STAMP = "missing_stamp"
UNKNOWN_ACCOUNT = "unknown_account"
NEGATIVE_AMOUNT = "negative_amount"
REPEATED_DAY = "repeated_day"

#: Key column of each source table.
KEYS = {
    "raw_accounts": "Id",
    "raw_contacts": "Id",
    "raw_opportunities": "Id",
    "opportunity_snapshots": "opportunity_id",
}


def _judged(rows: DataFrame, key: str, reason: Column, rank: Column | None = None) -> DataFrame:
    """Rows with their ``reason``, NULL for those that stay.

    Rows without a key are judged apart, so that they never meet in one window.
    """
    known = rows.where(F.col(key).isNotNull())
    if rank is not None:
        known = known.withColumn("_rank", rank)
    known = known.withColumn(REASON, reason).select(*rows.columns, REASON)
    return known.union(rows.where(F.col(key).isNull()).withColumn(REASON, F.lit(MISSING_ID)))


def judge_accounts(raw: DataFrame) -> DataFrame:
    """Per account the row that current state picks stays, if it has a stamp; any row if it picks none."""
    deleted = F.coalesce(safe_boolean("IsDeleted"), F.lit(False))
    stamp = text_to_utc("SystemModstamp")
    order = [deleted.asc(), stamp.desc_nulls_last(), F.col("extracted_at").desc_nulls_first()]
    rank = F.row_number().over(Window.partitionBy("Id").orderBy(*order))
    reason = F.when(F.col("_rank") > 1, REPEATED_ID).when(~deleted & stamp.isNull(), MISSING_STAMP)
    return _judged(raw, "Id", reason, rank)


def judge_history(history: DataFrame) -> DataFrame:
    """One row per opportunity and day stays."""
    rank = F.row_number().over(Window.partitionBy("opportunity_id", "snapshot_date").orderBy("source_last_modified_at"))
    return _judged(history, "opportunity_id", F.when(F.col("_rank") > 1, REPEATED_DAY), rank)


def barred_opportunities(current: DataFrame, accounts: DataFrame) -> DataFrame:
    """``Id`` and ``reason`` of opportunities whose current version no error check would let pass."""
    known = accounts.select(F.col("account_id").alias("_known"))
    reason = F.when(F.col("account_id").isNotNull() & F.col("_known").isNull(), UNKNOWN_ACCOUNT).when(
        F.col("amount") < 0, NEGATIVE_AMOUNT
    )
    judged = current.where("opportunity_id is not null").join(known, F.col("account_id") == F.col("_known"), "left")
    return judged.select(F.col("opportunity_id").alias("Id"), reason.alias(REASON)).where(F.col(REASON).isNotNull())


def set_aside(store: TableStore, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """What remains of the raw tables and the snapshot history; the rest is stored as ``quarantined_<table>``.

    Each decision is checkpointed: where rows tie, deciding anew could keep
    another one.
    """
    session.ensure_checkpoint_dir(store.spark)
    judged = {
        "raw_accounts": judge_accounts(tables["raw_accounts"]).checkpoint(),
        "raw_contacts": _judged(tables["raw_contacts"], "Id", F.lit(None).cast("string")),
        "opportunity_snapshots": judge_history(tables["opportunity_snapshots"]).checkpoint(),
    }
    accounts = judged["raw_accounts"].where(F.col(REASON).isNull())
    opportunities = tables["raw_opportunities"]
    barred = barred_opportunities(
        models.current_opportunities(models.stg_opportunities(opportunities)),
        models.current_accounts(models.stg_accounts(accounts)),
    ).checkpoint()
    # Few opportunities are barred, but a left join keeps the raw rows in place only where Spark can see that.
    reasons = opportunities.join(barred, "Id", "left").select(*opportunities.columns, REASON)
    judged["raw_opportunities"] = reasons.withColumn(REASON, F.when(F.col("Id").isNull(), MISSING_ID).otherwise(F.col(REASON)))
    for name, rows in judged.items():
        store.write(f"quarantined_{name}", rows.where(F.col(REASON).isNotNull()))
    return {name: rows.where(F.col(REASON).isNull()).drop(REASON) for name, rows in judged.items()}


def report(store: TableStore) -> DataFrame:
    """How many rows the latest run set aside, per table, record and reason."""
    counts = None
    for name, key in KEYS.items():
        rows = store.read(f"quarantined_{name}")
        if rows is None:
            continue
        counted = rows.groupBy(F.lit(name).alias("source_table"), F.col(key).alias("record_id"), REASON).agg(
            F.count(F.lit(1)).alias("row_count")
        )
        counts = counted if counts is None else counts.union(counted)
    if counts is None:
        return store.spark.createDataFrame([], "source_table string, record_id string, reason string, row_count long")
    return counts
