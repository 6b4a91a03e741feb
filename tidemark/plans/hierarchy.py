"""Account parent chains: each account's top-level parent and its depth.

Chains are resolved by pointer jumping: every unresolved account points at
an ancestor and, each round, jumps to that ancestor's pointer, so a chain of
length ``L`` resolves in ``log2(L)`` rounds of one join each.  Each round is
checkpointed to the shared folder to keep the lineage short.  Accounts whose
chain enters a cycle never resolve and get a NULL top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import session
from tidemark.plans.analytics import MONEY, is_open

# Upper bound on rounds: 2**62 links, far beyond any real chain.
MAX_ROUNDS = 62


def resolve_tops(accounts: DataFrame, key: str = "account_id", parent: str = "parent_account_id") -> DataFrame:
    """``(key, top, depth)`` for every non-NULL key.

    A parent that is NULL or names no account ends the chain; the account
    holding it is a top with depth 0.  Keys in or leading into a cycle get
    NULL top and depth.
    """
    spark = accounts.sparkSession
    session.ensure_checkpoint_dir(spark)
    nodes = accounts.where(F.col(key).isNotNull()).select(F.col(key).alias("node"), F.col(parent).alias("parent"))
    known = nodes.select(F.col("node").alias("parent")).distinct().withColumn("known", F.lit(True))
    linked = nodes.join(known, on="parent", how="left")
    has_parent = F.coalesce(F.col("known"), F.lit(False))
    state = linked.select(
        "node",
        F.when(has_parent, F.col("parent")).otherwise(F.col("node")).alias("ptr"),
        F.when(has_parent, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
        (~has_parent).alias("done"),
    ).checkpoint(eager=True)

    pending_before = state.where(~F.col("done")).count()
    for _ in range(MAX_ROUNDS):
        if pending_before == 0:
            break
        step = state.select(
            F.col("node").alias("ptr"), F.col("ptr").alias("next_ptr"),
            F.col("dist").alias("next_dist"), F.col("done").alias("next_done"),
        )
        pending = state.where(~F.col("done")).join(step, on="ptr", how="inner").select(
            "node", F.col("next_ptr").alias("ptr"),
            (F.col("dist") + F.col("next_dist")).alias("dist"), F.col("next_done").alias("done"),
        )
        state = state.where(F.col("done")).unionByName(pending).checkpoint(eager=True)
        pending_now = state.where(~F.col("done")).count()
        if pending_now == pending_before:
            break
        pending_before = pending_now

    return state.select(
        F.col("node").alias(key),
        F.when(F.col("done"), F.col("ptr")).alias("top_account_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
    )


def hierarchy_rollup(current_accounts: DataFrame, fct: DataFrame) -> DataFrame:
    """Open pipeline of each account's whole group, keyed by account.

    Open amounts are summed per account first, then per top, so the join to
    the chain table carries one row per account, never one per opportunity.
    """
    tops = resolve_tops(current_accounts)
    per_account = (
        fct.where(is_open() & F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.sum("amount").alias("amount"))
    )
    per_top = (
        tops.where(F.col("top_account_id").isNotNull())
        .join(per_account, on="account_id", how="inner")
        .groupBy("top_account_id")
        .agg(F.sum("amount").alias("group_amount"))
    )
    return tops.join(per_top, on="top_account_id", how="left").select(
        "account_id", "top_account_id", "depth",
        F.when(
            F.col("top_account_id").isNotNull(),
            F.round(F.coalesce(F.col("group_amount"), F.lit(0)), 2),
        ).cast(MONEY).alias("group_open_amount"),
    )
