"""What happened between versions and between snapshot days.

The version history joins every known version of an opportunity into spans of
validity.  The other reports compare snapshot days.  Days without a snapshot
are not filled: a day is compared with the latest one before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.plans.analytics import MONEY, distinct_history, history_open, money_sum, ratio, weighted_sum

#: What a version says about its opportunity.
VERSION_COLUMNS = (
    "account_id", "owner_id", "stage_name", "amount", "probability", "close_date",
    "is_closed", "is_won", "is_deleted",
)


def version_history(staged: DataFrame) -> DataFrame:
    """Every version of every opportunity with the span in which it was valid.

    A version begins at its change stamp and ends where the next one begins, so
    spans neither overlap nor leave gaps.  Rows with the same stamp are one
    version; where they differ, the greatest row stands for it.  Rows without an
    id or a stamp are left out.
    """
    versions = (
        staged.where(F.col("opportunity_id").isNotNull() & F.col("systemmodstamp").isNotNull())
        .groupBy("opportunity_id", F.col("systemmodstamp").alias("valid_from"))
        .agg(F.max(F.struct(*VERSION_COLUMNS)).alias("version"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("opportunity_id").orderBy("valid_from"))
    return versions.withColumn("valid_to", following).select(
        "opportunity_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "version.*"
    )


def states_on_missing_days(history: DataFrame, staged: DataFrame, last_day: dt.date) -> DataFrame:
    """Snapshot rows for every day up to ``last_day`` that the history lacks.

    A daily snapshot shows what was known at 02:00 UTC.  Known are the live
    versions in ``staged``, each from its change stamp on, and the stored
    snapshots, each from 02:00 of its day on; the latest one counts.  Each
    state is repeated for the missing days until the next one begins.
    """
    values = ("stage_name", "amount", "probability", "close_date")
    versions = staged.where(~F.coalesce("is_deleted", F.lit(False))).select(
        "opportunity_id", F.col("systemmodstamp").alias("known_at"), F.col("systemmodstamp").alias("source_last_modified_at"), *values
    )
    taken_at = F.col("snapshot_date").cast("timestamp") + F.expr("interval 2 hours")
    snapshots = history.select("opportunity_id", taken_at.alias("known_at"), "source_last_modified_at", *values)
    # The first day whose snapshot shows a state; only the latest state of such a day is ever seen.
    first_day = F.to_date(F.col("known_at") + F.expr("interval 22 hours") - F.expr("interval 1 microsecond"))
    states = (
        versions.union(snapshots)
        .where(F.col("opportunity_id").isNotNull() & F.col("known_at").isNotNull())
        .groupBy("opportunity_id", first_day.alias("first_day"))
        .agg(F.max(F.struct("known_at", "source_last_modified_at", *values)).alias("state"))
    )
    stored = history.agg(F.collect_set("snapshot_date").alias("days"), F.min("snapshot_date").alias("first"))
    calendar = F.when(F.col("first") <= F.lit(last_day), F.sequence("first", F.lit(last_day)))
    missing = stored.select(F.array_except(calendar, "days")).scalar()
    following = F.lead("first_day").over(Window.partitionBy("opportunity_id").orderBy("first_day"))
    shown = F.filter("missing", lambda day: (day >= F.col("first_day")) & (F.col("next_day").isNull() | (day < F.col("next_day"))))
    return (
        states.withColumns({"next_day": following, "missing": missing})
        .select("opportunity_id", F.explode(shown).alias("snapshot_date"), "state")
        .select("opportunity_id", "snapshot_date", *[f"state.{c}" for c in (*values, "source_last_modified_at")])
    )


def stage_velocity(history: DataFrame) -> DataFrame:
    """How long opportunities stay in each stage: the median of all stays whose begin and end were seen.

    A stay is a run of snapshot days in one stage.  It begins on the first day
    and ends when the next stay begins.  The day an opportunity shows several
    stages is skipped for it; days without a row don't end a stay.
    """
    known = history.where(F.col("opportunity_id").isNotNull() & F.col("stage_name").isNotNull())
    days = (
        known.groupBy("opportunity_id", "snapshot_date")
        .agg(F.min("stage_name").alias("stage_name"), F.max("stage_name").alias("other"))
        .where("stage_name = other")
    )
    in_order = Window.partitionBy("opportunity_id").orderBy("snapshot_date")
    before = F.lag("stage_name").over(in_order)
    begun = days.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("stage_name")))
    stays = begun.withColumn("until", F.lead("snapshot_date").over(in_order))
    seen = F.col("until").isNotNull() & (F.col("snapshot_date") > history.agg(F.min("snapshot_date")).scalar())
    return (
        stays.select("stage_name", F.when(seen, F.date_diff("until", "snapshot_date")).alias("days"))
        .groupBy("stage_name")
        .agg(
            F.count("days").alias("completed_stays"),
            F.median("days").alias("median_days"),
            F.count_if(F.col("days").isNull()).alias("other_stays"),
        )
    )


def snapshot_days(history: DataFrame) -> DataFrame:
    """Snapshot days, each with the one before and after it: one row a day."""
    days = Window.orderBy("snapshot_date")
    return history.select("snapshot_date").distinct().select(
        "snapshot_date",
        F.lag("snapshot_date").over(days).alias("previous_date"),
        F.lead("snapshot_date").over(days).alias("next_date"),
    )


def open_amount_bridge(history: DataFrame) -> DataFrame:
    """Each change of the open pipeline between snapshot days, by its cause.

    Every row counts twice: with its amount on its own day, and against it on
    the next.  What that leaves for an opportunity is its change, which has one
    cause: it was added, raised or lowered, or it left the pipeline as won, lost
    or dropped.  Opening amount and changes add up to the closing amount.
    """
    amount = F.when(history_open(), F.coalesce("amount", F.lit(0).cast("decimal(38,9)")))
    stage = lambda name: F.coalesce(F.col("stage_name") == name, F.lit(False))
    rows = distinct_history(history).select("opportunity_id", "snapshot_date", "stage_name", amount.alias("amount"))
    none, no = F.lit(None).cast("decimal(38,9)"), F.lit(False)
    now = rows.select(
        "opportunity_id", "snapshot_date", F.col("amount").alias("closing"), none.alias("opening"),
        stage("Closed Won").alias("won"), stage("Closed Lost").alias("lost"),
    )
    before = rows.where("amount is not null").join(snapshot_days(history), "snapshot_date").where("next_date is not null").select(
        "opportunity_id", F.col("next_date").alias("snapshot_date"), none.alias("closing"), F.col("amount").alias("opening"),
        no.alias("won"), no.alias("lost"),
    )
    signed = F.coalesce("closing", -F.col("opening"))
    deals = now.union(before).groupBy("opportunity_id", "snapshot_date").agg(
        F.sum("opening").alias("opening"), F.sum("closing").alias("closing"), F.sum(signed).alias("change"),
        F.max("won").alias("won"), F.max("lost").alias("lost"),
    )
    was, is_now = F.col("opening").isNotNull(), F.col("closing").isNotNull()
    cause = (
        F.when(was & is_now, F.when(F.col("change") > 0, "raised").otherwise("lowered"))
        .when(is_now, "added")
        .when(was, F.when(F.col("won"), "won").when(F.col("lost"), "lost").otherwise("dropped"))
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,9)")
    causes = [total(F.when(F.col("cause") == c, F.col("change"))).alias(c) for c in ("added", "raised", "lowered", "won", "lost", "dropped")]
    days = deals.withColumn("cause", cause).groupBy("snapshot_date").agg(
        total("opening").alias("opening_amount"), *causes, total("closing").alias("closing_amount")
    )
    return days.join(snapshot_days(history).where("previous_date is not null"), "snapshot_date").select(
        "snapshot_date", "previous_date", "opening_amount", "added", "raised", "lowered", "won", "lost", "dropped", "closing_amount"
    )


def owner_pipeline_trend(history: DataFrame, current: DataFrame) -> DataFrame:
    """Open and weighted pipeline per owner and snapshot day, with the change since the day before.

    Snapshots hold no owner, so an opportunity counts for its present one on
    all days; those without an owner form one group.  Every owner has a row for
    every snapshot day, with zeros where nothing was open.
    """
    owners = current.where("opportunity_id is not null").select("opportunity_id", "owner_id")
    rows = distinct_history(history).join(owners, "opportunity_id", "left").select(
        "owner_id", "snapshot_date", "stage_name", "amount", "probability"
    )
    every_day = history.agg(F.collect_set("snapshot_date")).scalar()
    nothing = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("stage_name", "amount", "probability")]
    idle = rows.select("owner_id").distinct().select("owner_id", F.explode(every_day).alias("snapshot_date"), *nothing)
    per_day = rows.union(idle).groupBy("snapshot_date", "owner_id").agg(
        F.count_if(history_open()).alias("open_count"),
        money_sum(F.when(history_open(), F.col("amount"))).alias("open_amount"),
        weighted_sum(where=history_open()).alias("weighted_amount"),
    )
    days = Window.partitionBy("owner_id").orderBy("snapshot_date")
    return per_day.select(
        "snapshot_date", "owner_id", "open_count", "open_amount", "weighted_amount",
        F.lag("snapshot_date").over(days).alias("previous_date"),
        (F.col("open_amount") - F.lag("open_amount").over(days)).cast(MONEY).alias("change_open_amount"),
    )


def forecast_backtest(history: DataFrame, current: DataFrame) -> DataFrame:
    """What each day's open deals were expected to bring, next to what they brought once closed.

    Deals that are still open, or no longer known, are left out of both.
    """
    closed = current.where(F.col("is_closed") & F.col("opportunity_id").isNotNull()).select("opportunity_id", "is_closed", "is_won")
    covered: Column = history_open() & F.col("is_closed").isNotNull()
    won = covered & F.coalesce("is_won", F.lit(False))
    return (
        distinct_history(history).join(closed, "opportunity_id", "left").groupBy("snapshot_date")
        .agg(
            F.count_if(covered).alias("closed_deals"),
            weighted_sum(where=covered).alias("expected_amount"),
            money_sum(F.when(won, F.col("amount"))).alias("won_amount"),
        )
        .withColumn("realised_ratio", ratio(F.col("won_amount"), F.col("expected_amount")))
    )
