"""Sales-pipeline analytics over the opportunity fact and the snapshot history.

Shared definitions: an opportunity is open when ``is_closed`` is false (NULL
is not open); its weighted amount is ``amount * probability / 100``, with
probability a percentage.  Sums skip NULL amounts, are 0 over no rows and
round half up to cents at the end.  In the snapshot history, which has no
``is_closed``, open means a stage that is set and is not a closed stage, and
exact repeated rows count once.

Every aggregate groups before it joins, so a hot account is combined on the
map side and never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidemark.sources.contracts import CLOSED_STAGES

MONEY = T.DecimalType(38, 2)
# Exact difference of two decimal(38,9) amounts needs one spare digit.
_AMOUNT_DIFF = T.DecimalType(37, 9)


def is_open(c: str = "is_closed") -> Column:
    return F.col(c) == F.lit(False)


def money_sum(c: Column) -> Column:
    """Sum rounded half up to cents; 0 over no (non-NULL) values."""
    return F.round(F.coalesce(F.sum(c), F.lit(0)), 2).cast(MONEY)


def _weighted(amount: str, probability: str) -> tuple[Column, Column]:
    """``amount * probability`` with all its decimals, and as Spark rounds it.

    Two wide decimals multiply to six places only.  Amounts below 10**16 are
    narrowed first, which keeps every place; larger ones have no exact form.
    """
    exact = F.col(amount).try_cast(T.DecimalType(25, 9)) * F.col(probability).try_cast(T.DecimalType(12, 9))
    return exact, F.col(amount) * F.col(probability)


def _percent(c: Column) -> Column:
    """Hundredths, rounded half up to cents once."""
    return F.round(c / 100, 2).cast(MONEY)


def weighted_sum(amount: str = "amount", probability: str = "probability", where: Column | None = None) -> Column:
    """Sum of ``amount * probability / 100`` over the rows ``where`` holds, rounded at the end; 0 over none."""
    exact, plain = _weighted(amount, probability)
    if where is not None:
        exact, plain = F.when(where, exact), F.when(where, plain)
    complete = F.count(exact) == F.count(plain)
    return F.coalesce(F.when(complete, _percent(F.sum(exact))).otherwise(_percent(F.sum(plain))), F.lit(0).cast(MONEY))


def weighted_amount(amount: str = "amount", probability: str = "probability") -> Column:
    """One row's weighted amount in cents; NULL when amount or probability is."""
    exact, plain = _weighted(amount, probability)
    return F.coalesce(_percent(exact), _percent(plain))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def history_open(stage: str = "stage_name") -> Column:
    return F.col(stage).isNotNull() & ~F.col(stage).isin(*CLOSED_STAGES)


def distinct_history(history: DataFrame) -> DataFrame:
    """The snapshot history with exact repeated rows counted once."""
    return history.distinct()


# ---------------------------------------------------------------- pipeline


def open_amount_by(fct: DataFrame, dim: DataFrame, attribute: str) -> DataFrame:
    """Open and weighted pipeline per value of one dimension attribute.

    Open fact rows join the dimension on the exact ``account_id``; a NULL
    attribute, a NULL account id and an unknown account all fall in the
    NULL group.  Values group as stored: case and blanks make separate groups.
    """
    attrs = dim.select("account_id", attribute).where(F.col("account_id").isNotNull())
    return (
        fct.where(is_open())
        .select("account_id", "amount", "probability")
        .join(attrs, on="account_id", how="left")
        .groupBy(attribute)
        .agg(
            F.count(F.lit(1)).alias("open_count"),
            money_sum(F.col("amount")).alias("open_amount"),
            weighted_sum().alias("weighted_amount"),
        )
    )


def sales_kpis(fct: DataFrame) -> DataFrame:
    """One row of headline figures over the whole fact."""
    closed = F.col("is_closed") == F.lit(True)
    return fct.agg(
        F.count(F.lit(1)).alias("opportunity_count"),
        F.count_if(is_open()).alias("open_count"),
        money_sum(F.when(is_open(), F.col("amount"))).alias("open_amount"),
        weighted_sum(where=is_open()).alias("weighted_amount"),
        F.count_if(closed).alias("closed_count"),
        F.count_if(closed & (F.col("is_won") == F.lit(True))).alias("won_count"),
        F.round(F.avg("amount"), 2).cast(MONEY).alias("avg_amount"),
    ).select(
        "opportunity_count", "open_count", "open_amount", "weighted_amount", "closed_count",
        "won_count", ratio(F.col("won_count"), F.col("closed_count")).alias("win_rate"), "avg_amount",
    )


def stage_distribution(fct: DataFrame) -> DataFrame:
    """Count, amount and share of all fact rows per exact stage text."""
    per_stage = fct.groupBy("stage_name").agg(
        F.count(F.lit(1)).alias("opportunity_count"),
        money_sum(F.col("amount")).alias("total_amount"),
    )
    # One row per distinct stage, so the global total is a tiny window.
    total = F.sum("opportunity_count").over(Window.partitionBy())
    return per_stage.select(
        "stage_name", "opportunity_count", "total_amount",
        ratio(F.col("opportunity_count"), total).alias("share"),
    )


# Close-date horizons in days from today: label, first day, last day.
CLOSE_BUCKETS = (("0-30", 0, 30), ("31-60", 31, 60), ("61-90", 61, 90))


def close_date_buckets(fct: DataFrame, today: dt.date) -> DataFrame:
    """Open pipeline due in each horizon; always one row per horizon.

    One pass computes every bucket's figures as columns, then ``stack``
    turns them into rows, so empty buckets still appear with zeros.
    """
    days = F.datediff(F.col("close_date"), F.lit(today))
    aggs = []
    for label, lo, hi in CLOSE_BUCKETS:
        inside = is_open() & days.between(lo, hi)
        aggs += [
            F.count_if(inside).alias(f"n_{lo}"),
            money_sum(F.when(inside, F.col("amount"))).alias(f"a_{lo}"),
            weighted_sum(where=inside).alias(f"w_{lo}"),
        ]
    stacked = ", ".join(f"'{label}', n_{lo}, a_{lo}, w_{lo}" for label, lo, _ in CLOSE_BUCKETS)
    return fct.agg(*aggs).selectExpr(
        f"stack({len(CLOSE_BUCKETS)}, {stacked}) AS (bucket, open_count, open_amount, weighted_amount)"
    )


def with_rank(top: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` numbered 1..k.

    ``limit`` after ``orderBy`` plans a per-partition top-k merged on one
    task, so only ``k`` rows per partition move; the rank window then runs
    over those ``k`` rows alone.
    """
    head = top.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_accounts_open_amount(fct: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest open pipeline, ties by id."""
    per_account = (
        fct.where(is_open() & F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.max("account_name").alias("account_name"),
            F.count(F.lit(1)).alias("open_count"),
            money_sum(F.col("amount")).alias("open_amount"),
        )
    )
    ranked = with_rank(per_account, [F.col("open_amount").desc(), F.col("account_id").asc()], k)
    return ranked.select("rank", "account_id", "account_name", "open_count", "open_amount")


def forecast_by_close_month(fct: DataFrame) -> DataFrame:
    """Weighted open pipeline per calendar month of the close date."""
    return (
        fct.where(is_open())
        .groupBy(F.trunc("close_date", "month").alias("close_month"))
        .agg(F.count(F.lit(1)).alias("open_count"), weighted_sum().alias("weighted_amount"))
    )


def open_opportunity_list(
    fct: DataFrame,
    dim: DataFrame,
    *,
    industry: str | None = None,
    account_types: Sequence[str] | None = None,
    stages: Sequence[str] | None = None,
    active_only: bool = False,
    close_from: dt.date | None = None,
    close_to: dt.date | None = None,
) -> DataFrame:
    """Open opportunities filtered the way a sales user asks for them.

    Account filters apply to the dimension before the join, so only the
    matching accounts meet the fact; text matches exactly.
    """
    accounts = dim.where(F.col("account_id").isNotNull())
    if industry is not None:
        accounts = accounts.where(F.col("industry") == F.lit(industry))
    if account_types is not None:
        accounts = accounts.where(F.col("account_type").isin(*account_types))
    if active_only:
        accounts = accounts.where(F.col("is_active") == F.lit(True))
    opps = fct.where(is_open())
    if stages is not None:
        opps = opps.where(F.col("stage_name").isin(*stages))
    if close_from is not None:
        opps = opps.where(F.col("close_date") >= F.lit(close_from))
    if close_to is not None:
        opps = opps.where(F.col("close_date") <= F.lit(close_to))
    return opps.join(accounts.select("account_id"), on="account_id", how="left_semi").select(
        "opportunity_id", "account_id", "account_name", "stage_name", "amount", "probability", "close_date"
    )


def likely_to_close(
    fct: DataFrame, today: dt.date, *, min_probability: float = 70, horizon_days: int = 30
) -> DataFrame:
    """Open deals at or above ``min_probability`` closing within the horizon."""
    return fct.where(
        is_open()
        & (F.col("probability") >= F.lit(min_probability))
        & F.col("close_date").between(F.lit(today), F.date_add(F.lit(today), horizon_days))
    ).select(
        "opportunity_id", "account_name", "stage_name", "amount", "probability", "close_date",
        weighted_amount().alias("weighted_amount"),
    )


def open_amount_by_owner(current: DataFrame) -> DataFrame:
    """Open pipeline and win rate per opportunity owner."""
    closed = F.col("is_closed") == F.lit(True)
    return current.groupBy("owner_id").agg(
        F.count_if(is_open()).alias("open_count"),
        money_sum(F.when(is_open(), F.col("amount"))).alias("open_amount"),
        weighted_sum(where=is_open()).alias("weighted_amount"),
        F.count_if(closed).alias("closed_count"),
        F.count_if(closed & (F.col("is_won") == F.lit(True))).alias("won_count"),
    ).withColumn("win_rate", ratio(F.col("won_count"), F.col("closed_count")))


def _micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def stale_open_opportunities(fct: DataFrame, now: dt.datetime, *, max_age_days: int = 30) -> DataFrame:
    """Open deals whose source stamp is missing or older than ``max_age_days``."""
    stamp = F.col("source_last_modified_at")
    now_c = F.lit(now).cast("timestamp")
    cutoff = now_c - F.lit(dt.timedelta(days=max_age_days))
    return fct.where(is_open() & (stamp.isNull() | (stamp < cutoff))).select(
        "opportunity_id", "account_name", "stage_name", "amount", "source_last_modified_at",
        F.floor(_micros_between(now_c, stamp) / F.lit(86_400_000_000)).cast("int").alias("days_since_change"),
    )


def business_day(now: dt.datetime) -> Column:
    """The close date, or the date of ``now`` where it is missing."""
    return F.coalesce(F.col("close_date"), F.to_date(F.lit(now).cast("timestamp")))


def close_day_volume(fct: DataFrame, now: dt.datetime) -> DataFrame:
    """Fact rows per business day; days without rows do not appear."""
    return fct.groupBy(business_day(now).alias("business_day")).agg(
        F.count(F.lit(1)).alias("opportunities")
    )


def missing_days(dates: DataFrame, column: str, out: str) -> DataFrame:
    """Calendar days between the earliest and latest ``column`` with no row.

    The calendar is generated from the two bounds, so its size follows the
    date span, not the row count; the present days are an anti-join away.
    """
    present = dates.select(F.col(column).alias(out)).where(F.col(out).isNotNull()).distinct()
    calendar = present.agg(F.min(out).alias("lo"), F.max(out).alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias(out)
    )
    return calendar.join(present, on=out, how="left_anti")


def empty_close_days(fct: DataFrame, now: dt.datetime) -> DataFrame:
    """Days from the first to the last business day on which nothing closes."""
    return missing_days(fct.select(business_day(now).alias("business_day")), "business_day", "business_day")


def snapshot_gap_days(history: DataFrame) -> DataFrame:
    """Days between the first and last snapshot with no snapshot row."""
    return missing_days(history, "snapshot_date", "missing_date")


# ---------------------------------------------------------------- history


def open_amount_trend(history: DataFrame) -> DataFrame:
    """Open and weighted pipeline per snapshot day, with the change since the
    previous snapshot day; days without a snapshot are not filled."""
    per_day = (
        distinct_history(history)
        .groupBy("snapshot_date")
        .agg(
            F.count_if(history_open()).alias("open_count"),
            money_sum(F.when(history_open(), F.col("amount"))).alias("open_amount"),
            weighted_sum(where=history_open()).alias("weighted_amount"),
        )
    )
    # One row per snapshot day, so an unpartitioned window is small.
    w = Window.orderBy("snapshot_date")
    return per_day.select(
        "snapshot_date", "open_count", "open_amount", "weighted_amount",
        F.lag("snapshot_date").over(w).alias("previous_date"),
        (F.col("open_amount") - F.lag("open_amount").over(w)).cast(MONEY).alias("change_open_amount"),
    )


def stage_mix_trend(history: DataFrame) -> DataFrame:
    """Share of each stage among the rows of each snapshot day."""
    per_stage = (
        distinct_history(history)
        .groupBy("snapshot_date", "stage_name")
        .agg(F.count(F.lit(1)).alias("opportunity_count"))
    )
    day_total = F.sum("opportunity_count").over(Window.partitionBy("snapshot_date"))
    return per_stage.select(
        "snapshot_date", "stage_name", "opportunity_count",
        ratio(F.col("opportunity_count"), day_total).alias("share"),
    )


def biggest_movers(history: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest amount changes between consecutive snapshot days.

    Each opportunity's days are paired with its previous day; a day where
    the opportunity has two different rows cannot be paired on either side.
    """
    per_day = (
        distinct_history(history)
        .where(F.col("opportunity_id").isNotNull())
        .groupBy("opportunity_id", "snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.first("amount").alias("amount"),
            F.first("stage_name").alias("stage_name"),
        )
    )
    w = Window.partitionBy("opportunity_id").orderBy("snapshot_date")
    pairs = per_day.select(
        "opportunity_id", "snapshot_date", "n", "amount", "stage_name",
        F.lag("snapshot_date").over(w).alias("previous_date"),
        F.lag("n").over(w).alias("previous_n"),
        F.lag("amount").over(w).alias("old_amount"),
        F.lag("stage_name").over(w).alias("old_stage"),
    )
    changes = pairs.where(
        (F.col("n") == 1) & (F.col("previous_n") == 1)
        & F.col("amount").isNotNull() & F.col("old_amount").isNotNull()
    ).select(
        "opportunity_id", "snapshot_date", "previous_date", "old_amount",
        F.col("amount").alias("new_amount"),
        F.coalesce(
            (F.col("amount").try_cast(_AMOUNT_DIFF) - F.col("old_amount").try_cast(_AMOUNT_DIFF)).cast(T.DecimalType(38, 9)),
            (F.col("amount") - F.col("old_amount")).try_cast(T.DecimalType(38, 9)),
        ).alias("change"),
        "old_stage", F.col("stage_name").alias("new_stage"),
    ).where(F.col("change") != 0)
    ranked = with_rank(
        changes,
        [F.abs("change").desc(), F.col("opportunity_id").asc(), F.col("snapshot_date").asc()],
        k,
    )
    return ranked.select(
        "rank", "opportunity_id", "snapshot_date", "previous_date", "old_amount", "new_amount",
        "change", "old_stage", "new_stage",
    )


def win_rate_by_stage(history: DataFrame, fct: DataFrame) -> DataFrame:
    """Share won among closed deals that the history ever shows in a stage."""
    pairs = (
        history.select("opportunity_id", "stage_name")
        .where(F.col("opportunity_id").isNotNull() & F.col("stage_name").isNotNull())
        .distinct()
    )
    closed = fct.where(F.col("is_closed") == F.lit(True)).select("opportunity_id", "is_won")
    return (
        pairs.join(closed, on="opportunity_id", how="inner")
        .groupBy("stage_name")
        .agg(
            F.count(F.lit(1)).alias("closed_count"),
            F.count_if(F.col("is_won") == F.lit(True)).alias("won_count"),
        )
        .withColumn("win_rate", ratio(F.col("won_count"), F.col("closed_count")))
    )


# ---------------------------------------------------------------- exports


def account_change_activity(feed: DataFrame, stamp: Column) -> DataFrame:
    """Versions, distinct opportunities and latest change per account id."""
    return feed.groupBy("AccountId").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("Id").alias("opportunities"),
        F.max(stamp).alias("last_change"),
    )


def daily_change_volume(feed: DataFrame, stamp: Column, rsd: float = 0.01) -> DataFrame:
    """Changes per UTC day, with HyperLogLog estimates of distinct ids."""
    return feed.groupBy(F.to_date(stamp).alias("change_day")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.approx_count_distinct("Id", rsd).alias("approx_opportunities"),
        F.approx_count_distinct("AccountId", rsd).alias("approx_accounts"),
    )


def deal_size_quantiles(fct: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per stage."""
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        fct.where(F.col("amount").isNotNull())
        .groupBy("stage_name")
        .agg(F.count(F.lit(1)).alias("deals"), q.alias("q"))
        .select("stage_name", "deals", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def account_coverage(dim: DataFrame, contacts: DataFrame, fct: DataFrame) -> DataFrame:
    """Current contacts next to open pipeline for every account."""
    n_contacts = contacts.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("contact_count")
    )
    pipeline = (
        fct.where(is_open() & F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("open_count"), F.sum("amount").alias("open_sum"))
    )
    return (
        dim.where(F.col("account_id").isNotNull())
        .select("account_id", "account_name")
        .join(n_contacts, on="account_id", how="left")
        .join(pipeline, on="account_id", how="left")
        .select(
            "account_id", "account_name",
            F.coalesce("contact_count", F.lit(0)).cast("bigint").alias("contact_count"),
            F.coalesce("open_count", F.lit(0)).cast("bigint").alias("open_count"),
            F.round(F.coalesce("open_sum", F.lit(0)), 2).cast(MONEY).alias("open_amount"),
        )
    )


def stage_transitions(history: DataFrame) -> DataFrame:
    """How many opportunities moved from one stage to another between
    consecutive snapshot days: the flow through the funnel.

    Pairs are formed as in ``biggest_movers`` (a day with two different rows
    for an opportunity pairs with neither neighbour); only pairs whose stage
    changed count, NULL stages included as their own value.
    """
    per_day = (
        distinct_history(history)
        .where(F.col("opportunity_id").isNotNull())
        .groupBy("opportunity_id", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("n"), F.first("stage_name").alias("stage_name"))
    )
    w = Window.partitionBy("opportunity_id").orderBy("snapshot_date")
    pairs = per_day.select(
        "n", "stage_name",
        F.lag("n").over(w).alias("previous_n"),
        F.lag("stage_name").over(w).alias("old_stage"),
        F.lag("snapshot_date").over(w).alias("previous_date"),
    )
    moved = pairs.where(
        (F.col("n") == 1) & (F.col("previous_n") == 1) & ~F.col("old_stage").eqNullSafe(F.col("stage_name"))
    )
    return moved.groupBy(F.col("old_stage").alias("from_stage"), F.col("stage_name").alias("to_stage")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def duplicate_contact_emails(contacts: DataFrame) -> DataFrame:
    """Current contacts that share an e-mail once case and surrounding blanks
    are ignored: likely the same person entered twice.

    Reports counts and the id range per address rather than id lists, so a
    junk address shared by millions of rows never builds one huge row.
    """
    keyed = contacts.select(
        F.lower(F.trim(F.col("email"))).alias("email_key"), "contact_id", "account_id"
    ).where(F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    return (
        keyed.groupBy("email_key")
        .agg(
            F.count(F.lit(1)).alias("contact_count"),
            F.count_distinct("account_id").alias("account_count"),
            F.min("contact_id").alias("first_contact_id"),
            F.max("contact_id").alias("last_contact_id"),
        )
        .where(F.col("contact_count") > 1)
    )
