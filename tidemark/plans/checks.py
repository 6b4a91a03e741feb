"""The 27 warehouse checks, their severities and the status report.

An ``error`` check fails the refresh, a ``warn`` check only reports.  Each
check is a violations DataFrame over one model; ``failures`` is its row
count.  The report unions one count per check into a single plan, so
models shared by several checks are planned once and their shuffles reused.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.casts import safe_numeric
from tidemark.operators import quality as q
from tidemark.plans import analytics
from tidemark.plans.models import STAGING_MODELS, typed_column
from tidemark.sources.contracts import ACCEPTED_ACCOUNT_TYPES, ACCEPTED_STAGES

ERROR = "error"
WARN = "warn"

# Age beyond which the raw opportunity table counts as stale.
FRESHNESS_MAX_AGE = dt.timedelta(days=7)
# Share of populated revenue text allowed to fail typing, as num/den.
REVENUE_FAILURE_THRESHOLD = (5, 100)

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    name: str
    model: str
    severity: str
    kind: str
    violations: Callable[[Models], DataFrame]
    column: str | None = None
    #: What a run can choose the check by; a severity is no tag.
    tags: tuple[str, ...] = ()


def _not_null(model: str, column: str) -> Check:
    return Check(f"not_null_{column}", model, ERROR, "not_null", lambda m: q.check_not_null(m[model], column), column)


def _unique(model: str, column: str) -> Check:
    return Check(f"unique_{column}", model, ERROR, "unique", lambda m: q.check_unique(m[model], column), column)


def _relationship(model: str, parent: str) -> Check:
    return Check(
        "relationships_account_id", model, ERROR, "relationships",
        lambda m: q.check_relationships(m[model], "account_id", m[parent], "account_id"), "account_id",
    )


def _accepted(model: str, column: str, values: tuple[str, ...]) -> Check:
    return Check(
        f"accepted_values_{column}", model, WARN, "accepted_values",
        lambda m: q.check_accepted_values(m[model], column, values), column,
    )


def revenue_pairs(raw_accounts: DataFrame) -> DataFrame:
    """Raw revenue text next to its typed value, one row per raw row."""
    return raw_accounts.select(
        F.col("AnnualRevenue").alias("raw_value"), safe_numeric("AnnualRevenue").alias("typed_value")
    )


def all_checks(now: dt.datetime) -> list[Check]:
    """Every check, grouped by model in build order."""
    return [
        Check(
            "raw_freshness", "raw_opportunities", WARN, "freshness",
            lambda m: q.check_freshness(m["raw_opportunities"], "extracted_at", now, FRESHNESS_MAX_AGE),
            tags=("warn",),
        ),
        _not_null("stg_accounts", "account_id"),
        _unique("stg_accounts", "account_id"),
        _accepted("stg_accounts", "account_type", ACCEPTED_ACCOUNT_TYPES),
        Check(
            "revenue_cast_failure", "stg_accounts", WARN, "cast_failure",
            lambda m: q.check_cast_failure(
                revenue_pairs(m["raw_accounts"]), "raw_value", "typed_value", REVENUE_FAILURE_THRESHOLD
            ),
            tags=("warn",),
        ),
        _not_null("stg_contacts", "contact_id"),
        _not_null("stg_opportunities", "opportunity_id"),
        _accepted("stg_opportunities", "stage_name", ACCEPTED_STAGES),
        _not_null("current_accounts", "account_id"),
        _unique("current_accounts", "account_id"),
        _not_null("current_accounts", "systemmodstamp"),
        _not_null("current_contacts", "contact_id"),
        _unique("current_contacts", "contact_id"),
        _not_null("current_opportunities", "opportunity_id"),
        _unique("current_opportunities", "opportunity_id"),
        _relationship("current_opportunities", "current_accounts"),
        _not_null("dim_accounts", "account_id"),
        _unique("dim_accounts", "account_id"),
        _not_null("fct_opportunities", "opportunity_id"),
        _unique("fct_opportunities", "opportunity_id"),
        _relationship("fct_opportunities", "dim_accounts"),
        Check(
            "amount_non_negative", "fct_opportunities", ERROR, "non_negative",
            lambda m: q.check_non_negative(m["fct_opportunities"], "amount").select("opportunity_id", "amount"),
        ),
        Check(
            "stage_drift", "fct_opportunities", WARN, "stage_drift",
            lambda m: stage_drift(m["fct_opportunities"]),
            tags=("warn",),
        ),
        Check(
            "volume_diagnostic", "fct_opportunities", WARN, "volume",
            lambda m: q.check_daily_volume(analytics.close_day_volume(m["fct_opportunities"], now), "opportunities"),
            tags=("info",),
        ),
        _not_null("history_snapshot", "opportunity_id"),
        _not_null("history_snapshot", "snapshot_date"),
        Check(
            "snapshot_grain", "history_snapshot", ERROR, "grain",
            lambda m: q.check_grain(m["history_snapshot"], ["opportunity_id", "snapshot_date"]),
        ),
    ]


def stage_drift(fct: DataFrame) -> DataFrame:
    """Fact rows whose set stage is not exactly one of the accepted stages."""
    return fct.where(F.col("stage_name").isNotNull() & ~F.col("stage_name").isin(*ACCEPTED_STAGES)).select(
        "opportunity_id", "stage_name"
    )


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def status_of(severity: str, failures) -> F.Column:
    return (
        F.when(failures.isNull(), F.lit("skipped"))
        .when(failures == 0, F.lit("pass"))
        .otherwise(F.lit("fail" if severity == ERROR else "warn"))
    )


def count_row(check: Check, models: Models) -> DataFrame:
    """One report row for ``check``: its violation count and status."""
    failures = F.col("failures")
    return check.violations(models).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check.name).alias("check_name"),
        F.lit(check.model).alias("model"),
        F.lit(check.severity).alias("severity"),
        failures,
        status_of(check.severity, failures).alias("status"),
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def tags_of(check: Check) -> set[str]:
    """What a check can be selected by: its own tags, its kind, model and name."""
    return {*check.tags, check.kind, check.model, check.name}


def quality_report(
    models: Models, now: dt.datetime, checks: list[Check] | None = None, tags: Iterable[str] | None = None
) -> DataFrame:
    """Status of every check: ``pass``, or ``fail`` (error) / ``warn`` (warn).

    ``tags`` keeps only checks carrying one of them, for example
    ``["fct_opportunities"]`` for one model.
    """
    checks = all_checks(now) if checks is None else checks
    if tags is not None:
        wanted = set(tags)
        checks = [c for c in checks if tags_of(c) & wanted]
    if not checks:
        return models["raw_opportunities"].sparkSession.createDataFrame([], REPORT_SCHEMA)
    return union_all(count_row(c, models) for c in checks)


def diagnostics(models: Models, now: dt.datetime, tags: Iterable[str] = ("warn", "info")) -> DataFrame:
    """The pass after a refresh: checks with one of ``tags`` report what they find and never fail the run."""
    wanted = set(tags)
    frames = [
        count_row(check, models).select(
            "check_name", "model", F.lit(tag).alias("tag"), "failures", status_of(WARN, F.col("failures")).alias("status")
        )
        for check in all_checks(now)
        for tag in check.tags
        if tag in wanted
    ]
    if not frames:
        schema = "check_name string, model string, tag string, failures long, status string"
        return models["raw_opportunities"].sparkSession.createDataFrame([], schema)
    return union_all(frames)


def select_checks(checks: list[Check], *, kinds: Iterable[str] | None = None, models: Iterable[str] | None = None):
    kinds = set(kinds) if kinds is not None else None
    models = set(models) if models is not None else None
    return [
        c for c in checks
        if (kinds is None or c.kind in kinds) and (models is None or c.model in models)
    ]


def not_null_counts(models: Models, now: dt.datetime) -> DataFrame:
    """NULL counts of the eleven never-empty columns."""
    checks = select_checks(all_checks(now), kinds=["not_null"])
    return union_all(
        c.violations(models).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"), "failures"
        )
        for c in checks
    )


def unique_violations(models: Models, now: dt.datetime) -> DataFrame:
    """Repeated non-NULL values of the six unique columns."""
    checks = select_checks(all_checks(now), kinds=["unique"])
    return union_all(
        c.violations(models).select(
            F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"), "value", "n_records"
        )
        for c in checks
    )


def relationship_violations(models: Models, now: dt.datetime) -> DataFrame:
    """Opportunities whose account reference points to no known account."""
    checks = select_checks(all_checks(now), kinds=["relationships"])
    return union_all(
        c.violations(models).select(F.lit(c.model).alias("model"), "opportunity_id", "account_id") for c in checks
    )


def accepted_value_violations(models: Models, now: dt.datetime) -> DataFrame:
    """Picklist values outside the accepted lists, one row per value."""
    checks = select_checks(all_checks(now), kinds=["accepted_values"])
    return union_all(
        c.violations(models).select(
            F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"), "value", "n_records"
        )
        for c in checks
    )


def cast_failure_by_column(warehouse) -> DataFrame:
    """Populated raw text against populated typed values for every typed
    staging column (20 in all), one scan per raw table."""
    raw_of = {
        "stg_accounts": warehouse.raw_accounts,
        "stg_contacts": warehouse.raw_contacts,
        "stg_opportunities": warehouse.raw_opportunities,
    }
    frames = []
    for model in STAGING_MODELS:
        typed_fields = model.typed_fields
        raw = raw_of[model.name]
        # Staging is a projection of raw, so both sides come from one scan.
        pairs = raw.select(
            *[F.col(f.source).alias(f"r{i}") for i, f in enumerate(typed_fields)],
            *[typed_column(f).alias(f"t{i}") for i, f in enumerate(typed_fields)],
        )
        counts = pairs.agg(
            *[F.count_if(q.populated_text(f"r{i}")).alias(f"r{i}") for i in range(len(typed_fields))],
            *[F.count(F.col(f"t{i}")).alias(f"t{i}") for i in range(len(typed_fields))],
        )
        stacked = ", ".join(f"'{f.name}', r{i}, t{i}" for i, f in enumerate(typed_fields))
        frames.append(
            counts.selectExpr(
                f"'{model.name}' AS model",
                f"stack({len(typed_fields)}, {stacked}) AS (column_name, raw_populated, typed_populated)",
            )
        )
    out = union_all(frames)
    return out.select(
        "model", "column_name", "raw_populated", "typed_populated",
        F.when(F.col("raw_populated") == 0, F.lit(0.0))
        .otherwise(1 - F.col("typed_populated").cast("double") / F.col("raw_populated").cast("double"))
        .alias("failure_ratio"),
    )

