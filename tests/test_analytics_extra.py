"""Queries with no exact SQL: checked against brute force or stated bounds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators.ordering import global_row_number
from tidemark.plans import analytics, hierarchy, reports, win_model


def test_global_row_number_is_a_permutation(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    out = global_row_number(df, [F.col("k"), F.col("g")], "n", partitions=7).collect()
    ordered = sorted(out, key=lambda r: r["n"])
    assert [r["n"] for r in ordered] == list(range(1, 5001))
    assert [r["k"] for r in ordered] == sorted(r["k"] for r in out)


def brute_force_tops(links):
    """Follow each chain one link at a time; a revisit means a cycle."""
    out = {}
    for start in links:
        seen, node, depth = {start}, start, 0
        while True:
            parent = links[node]
            if parent is None or parent not in links:
                out[start] = (node, depth)
                break
            if parent in seen:
                out[start] = (None, None)
                break
            seen.add(parent)
            node, depth = parent, depth + 1
    return out


def test_resolve_tops_matches_brute_force(spark):
    # Made-up account links: a long chain, a two-cycle, a chain into the
    # cycle, a self-loop, a dangling parent and a lone top.
    links = {f"c{i}": f"c{i + 1}" for i in range(40)}
    links["c40"] = None
    links.update({"x": "y", "y": "x", "z": "x", "s": "s", "d": "missing", "lone": None})
    accounts = spark.createDataFrame(list(links.items()), "account_id string, parent_account_id string")
    got = {r["account_id"]: (r["top_account_id"], r["depth"]) for r in hierarchy.resolve_tops(accounts).collect()}
    assert got == brute_force_tops(links)


def test_hierarchy_rollup_totals(spark, sf001):
    rollup = reports.account_hierarchy_rollup(spark, sf001)
    w = reports.warehouse(spark, sf001)
    assert rollup.count() == w.current_accounts.where(F.col("account_id").isNotNull()).count()
    open_total = w.fct_opportunities.join(
        rollup.where(F.col("top_account_id").isNotNull()).select("account_id"), "account_id"
    ).where("is_closed = false").agg(F.sum("amount")).first()[0] or 0
    per_top = rollup.where(F.col("top_account_id").isNotNull()).groupBy("top_account_id").agg(
        F.max("group_open_amount").alias("g")
    )
    assert abs(float(per_top.agg(F.sum("g")).first()[0] or 0) - float(open_total)) < 0.01 * 1000


def test_daily_change_volume_within_five_percent(spark, sf001):
    est = reports.daily_change_volume(spark, sf001)
    feed = reports._opportunity_feed(spark, sf001)
    from tidemark.functions.casts import text_to_utc

    exact = feed.groupBy(F.to_date(text_to_utc("SystemModstamp")).alias("change_day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("Id").alias("ids"), F.count_distinct("AccountId").alias("accts")
    )
    rows = est.join(exact, "change_day", "full_outer").collect()
    for r in rows:
        assert r["versions"] == r["n"]
        assert abs(r["approx_opportunities"] - r["ids"]) <= 0.05 * r["ids"]
        assert abs(r["approx_accounts"] - r["accts"]) <= 0.05 * max(r["accts"], 1)


def test_deal_size_quantiles_within_rank_error(spark, sf001):
    got = {r["stage_name"]: r for r in reports.deal_size_quantiles(spark, sf001).collect()}
    fct = reports.fct_opportunities(spark, sf001).where(F.col("amount").isNotNull())
    amounts = {}
    for r in fct.select("stage_name", F.col("amount").cast("double").alias("a")).collect():
        amounts.setdefault(r["stage_name"], []).append(r["a"])
    assert set(got) == set(amounts)
    for stage, values in amounts.items():
        n = len(values)
        assert got[stage]["deals"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[stage][col]
            below = sum(1 for x in values if x < v)
            above = sum(1 for x in values if x > v)
            assert below <= q * n + 0.01 * n and above <= (1 - q) * n + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_win_model_holdout_auc(spark, folder):
    from tests.conftest import data_root

    w = reports.warehouse(spark, str(data_root() / folder))
    rows = win_model.training_rows(win_model.features(w.current_opportunities, w.dim_accounts))
    numbered = global_row_number(rows, [F.col("opportunity_id")], "n")
    train = numbered.where(F.col("n") % 5 != 0)
    holdout = numbered.where(F.col("n") % 5 == 0)
    assert win_model.holdout_auc(train, holdout) >= 0.60
    scores = reports.win_likelihood_model(spark, str(data_root() / folder))
    open_count = w.current_opportunities.where("is_closed = false").count()
    assert scores.count() == open_count
    assert scores.where((F.col("win_probability") < 0) | (F.col("win_probability") > 1)).count() == 0


def test_stale_days_round_down(spark):
    from tidemark.plans import analytics

    now = dt.datetime(2026, 2, 14, 3, 0, tzinfo=dt.timezone.utc)
    fct = spark.createDataFrame(
        [("a", None, None, None, False, dt.datetime(2026, 1, 14, 2, 59)),
         ("b", None, None, None, False, dt.datetime(2026, 1, 14, 3, 1)),
         ("c", None, None, None, False, None),
         ("d", None, None, None, False, dt.datetime(2026, 1, 15, 3, 0))],
        "opportunity_id string, account_name string, stage_name string, amount decimal(38,9), is_closed boolean, "
        "source_last_modified_at timestamp",
    )
    got = {r["opportunity_id"]: r["days_since_change"] for r in analytics.stale_open_opportunities(fct, now).collect()}
    # 30 days before now is 2026-01-15 03:00; exactly that old is not stale.
    assert got == {"a": 31, "b": 30, "c": None}


@pytest.fixture()
def deals(spark):
    rows = [
        ("o1", "a1", "Acme", "Prospecting", 10.0, 10.0, False, False),
        ("o2", "a1", "Acme", "Qualification", 20.0, 20.0, False, False),
        ("o3", "a1", "Acme", "Closed Won", 30.0, 100.0, True, True),
        ("o4", "a2", "Bolt", "Closed Lost", 40.0, 0.0, True, False),
        ("o5", "a2", "Bolt", None, 50.0, 20.0, False, False),
    ]
    columns = "opportunity_id string, account_id string, account_name string, stage_name string, amount double, probability double"
    frame = spark.createDataFrame(rows, f"{columns}, is_closed boolean, is_won boolean")
    return frame.withColumn("close_date", F.lit(dt.date(2026, 3, 1)))


def test_open_list_filters_by_stage(spark, deals):
    accounts = spark.createDataFrame([("a1",), ("a2",)], "account_id string")
    listed = lambda **how: {r.opportunity_id for r in analytics.open_opportunity_list(deals, accounts, **how).collect()}
    assert listed() == {"o1", "o2", "o5"}
    assert listed(stages=["Qualification", "Closed Won"]) == {"o2"}


def test_win_rate_counts_closed_deals_ever_seen_in_a_stage(spark, deals):
    seen = [("o3", "Prospecting"), ("o3", "Prospecting"), ("o4", "Prospecting"), ("o3", "Qualification"), ("o1", "Negotiation/Review")]
    history = spark.createDataFrame(seen, "opportunity_id string, stage_name string")
    found = {r.stage_name: (r.closed_count, r.won_count, float(r.win_rate)) for r in analytics.win_rate_by_stage(history, deals).collect()}
    assert found == {"Prospecting": (2, 1, 0.5), "Qualification": (1, 1, 1.0)}  # stages without closed deals have no rate
