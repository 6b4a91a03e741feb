"""Ready-to-run reports over a folder of landed tables.

Each function takes a session and the folder holding the raw tables
(``raw_accounts``, ``raw_contacts``, ``raw_opportunities``), the snapshot
history and the source exports as Parquet, builds the models it needs as a
first build, and returns the report as a lazy DataFrame.  Fact reports that
never read the account name take current opportunities directly: the fact
has exactly their rows and columns plus that name, so the result is the
same and the account ranking is not planned twice.  The dates they
use are the reporting parameters of the daily cycle they describe; the
underlying functions in ``analytics`` and ``checks`` take any date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark import session
from tidemark.functions.casts import text_to_utc
from tidemark.operators import quality as q
from tidemark.plans import analytics, checks, hierarchy, history, jobs, models, win_model
from tidemark.sources.contracts import OPPORTUNITY
from tidemark.sources.tables import load

UTC = dt.timezone.utc

# Reporting day of the refresh cycle and the refresh's run time.
TODAY = dt.date(2026, 2, 14)
REFRESH_TIME = dt.datetime(2026, 2, 14, 3, 0, tzinfo=UTC)
# Time at which the diagnostics pass judges raw freshness.
DIAGNOSTICS_TIME = dt.datetime(2026, 2, 22, 0, 0, tzinfo=UTC)

# The saved filter of the open-opportunity list.
LIST_INDUSTRY = "Technology"
LIST_ACCOUNT_TYPES = ("Customer - Direct", "Customer - Channel")
LIST_CLOSE_FROM = dt.date(2026, 2, 14)
LIST_CLOSE_TO = dt.date(2026, 5, 14)


def warehouse(spark: SparkSession, data_dir: str, any_tied: bool = True) -> models.Warehouse:
    """The models over a folder of landed tables.  Reports of few columns let any tied row win and scan less."""
    session.prepare(spark)
    return models.Warehouse(
        load(spark, data_dir, "raw_accounts"),
        load(spark, data_dir, "raw_contacts"),
        load(spark, data_dir, "raw_opportunities"),
        load(spark, data_dir, "opportunity_snapshots"),
        any_tied,
    )


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return load(spark, data_dir, "opportunity_snapshots")


# ------------------------------------------------------------ models


def staged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).stg_accounts


def staged_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).stg_contacts


def staged_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).stg_opportunities


def current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir, any_tied=False).current_accounts


def current_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir, any_tied=False).current_contacts


def current_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir, any_tied=False).current_opportunities


def current_state_propagate_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return models.current_opportunities(w.stg_opportunities, propagate_deletes=True)


def dim_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir, any_tied=False).dim_accounts


def fct_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir, any_tied=False).fct_opportunities


# ------------------------------------------------------------ pipeline


def open_amount_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return analytics.open_amount_by(w.current_opportunities, w.dim_accounts, "industry")


def open_amount_by_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return analytics.open_amount_by(w.current_opportunities, w.dim_accounts, "account_type")


def open_amount_by_billing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return analytics.open_amount_by(w.current_opportunities, w.dim_accounts, "billing_country")


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sales_kpis(warehouse(spark, data_dir).current_opportunities)


def stage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.stage_distribution(warehouse(spark, data_dir).current_opportunities)


def close_date_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.close_date_buckets(warehouse(spark, data_dir).current_opportunities, TODAY)


def top_accounts_open_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_accounts_open_amount(warehouse(spark, data_dir).fct_opportunities, 10)


def forecast_by_close_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.forecast_by_close_month(warehouse(spark, data_dir).current_opportunities)


def open_opportunity_list(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return analytics.open_opportunity_list(
        w.fct_opportunities, w.dim_accounts,
        industry=LIST_INDUSTRY, account_types=LIST_ACCOUNT_TYPES, active_only=True,
        close_from=LIST_CLOSE_FROM, close_to=LIST_CLOSE_TO,
    )


def likely_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.likely_to_close(warehouse(spark, data_dir).fct_opportunities, TODAY)


def open_amount_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.open_amount_by_owner(warehouse(spark, data_dir).current_opportunities)


def stale_open_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.stale_open_opportunities(warehouse(spark, data_dir).fct_opportunities, REFRESH_TIME)


def close_day_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.close_day_volume(warehouse(spark, data_dir).current_opportunities, REFRESH_TIME)


def empty_close_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.empty_close_days(warehouse(spark, data_dir).current_opportunities, REFRESH_TIME)


def deal_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.deal_size_quantiles(warehouse(spark, data_dir).current_opportunities)


def account_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return analytics.account_coverage(w.dim_accounts, w.current_contacts, w.fct_opportunities)


def account_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return hierarchy.hierarchy_rollup(w.current_accounts, w.fct_opportunities)


# ------------------------------------------------------------ history


def open_amount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.open_amount_trend(_history(spark, data_dir))


def stage_mix_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.stage_mix_trend(_history(spark, data_dir))


def biggest_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.biggest_movers(_history(spark, data_dir), 20)


def win_rate_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return analytics.win_rate_by_stage(w.history_snapshot, w.current_opportunities)


def snapshot_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.snapshot_gap_days(_history(spark, data_dir))


# ------------------------------------------------------------ exports


def _opportunity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return load(spark, data_dir, "opportunity_feed")


def account_change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.account_change_activity(_opportunity_feed(spark, data_dir), text_to_utc("SystemModstamp"))


def daily_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_change_volume(_opportunity_feed(spark, data_dir), text_to_utc("SystemModstamp"))


# ------------------------------------------------------------ checks


def not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.not_null_counts(warehouse(spark, data_dir), DIAGNOSTICS_TIME)


def unique_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.unique_violations(warehouse(spark, data_dir), DIAGNOSTICS_TIME)


def relationship_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.relationship_violations(warehouse(spark, data_dir), DIAGNOSTICS_TIME)


def accepted_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.accepted_value_violations(warehouse(spark, data_dir), DIAGNOSTICS_TIME)


def negative_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    opps = warehouse(spark, data_dir).current_opportunities
    return q.check_non_negative(opps, "amount").select("opportunity_id", "amount")


def snapshot_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_grain(_history(spark, data_dir), ["opportunity_id", "snapshot_date"])


def revenue_cast_failure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = warehouse(spark, data_dir).raw_accounts
    return q.check_cast_failure(
        checks.revenue_pairs(raw), "raw_value", "typed_value", checks.REVENUE_FAILURE_THRESHOLD
    )


def stage_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.stage_drift(warehouse(spark, data_dir).current_opportunities)


def raw_freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = warehouse(spark, data_dir).raw_opportunities
    return q.check_freshness(raw, "extracted_at", DIAGNOSTICS_TIME, checks.FRESHNESS_MAX_AGE)


def cast_failure_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.cast_failure_by_column(warehouse(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.quality_report(warehouse(spark, data_dir).materialized(), DIAGNOSTICS_TIME)


def diagnostics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.diagnostics(warehouse(spark, data_dir), DIAGNOSTICS_TIME)


def opportunity_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions from past loads and from the present export, whether or not it was loaded."""
    raw = warehouse(spark, data_dir).raw_opportunities
    export, _ = jobs.extract_batch(load(spark, data_dir, "opportunity_feed"), OPPORTUNITY, None, jobs.Run(REFRESH_TIME, ""))
    return history.version_history(models.stg_opportunities(raw.select(*export.columns).union(export)))


def stage_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.stage_velocity(_history(spark, data_dir))


def open_amount_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.open_amount_bridge(_history(spark, data_dir))


def owner_pipeline_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.owner_pipeline_trend(_history(spark, data_dir), warehouse(spark, data_dir).current_opportunities)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.forecast_backtest(_history(spark, data_dir), warehouse(spark, data_dir).current_opportunities)


def win_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return win_model.score_open(w.current_opportunities, w.dim_accounts)


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.stage_transitions(_history(spark, data_dir))


def duplicate_contact_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.duplicate_contact_emails(warehouse(spark, data_dir).current_contacts)
