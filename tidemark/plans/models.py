"""The warehouse models: staging views, current state, dimension and fact.

Staging renames and types the landed text, one row per raw row, with no
filter; it stays a lazy view so Catalyst inlines it into whatever reads it.
Current state keeps the latest live version per key.  The dimension and the
fact are projections of current state, the fact joined to the dimension for
the account name.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import session
from tidemark.functions import casts
from tidemark.operators.current_state import RANK_COLUMN, incremental_merge, recency_order


@dataclass(frozen=True)
class StagedField:
    """One staging column: its name, the raw field it comes from and its kind.

    Kinds: ``text`` (copied), ``numeric``, ``integer``, ``boolean``, ``date``,
    ``timestamp`` (guarded casts), ``keep`` (an audit column copied as is).
    """

    name: str
    source: str
    kind: str = "text"


def typed_column(f: StagedField, on_error: str = "null") -> Column:
    """The staging expression of one field."""
    src = F.col(f.source)
    if f.kind == "numeric":
        return casts.safe_numeric(src)
    if f.kind == "integer":
        return casts.safe_integer(src)
    if f.kind == "boolean":
        return casts.safe_boolean(src)
    if f.kind == "date":
        return casts.text_to_date(src, on_error=on_error)
    if f.kind == "timestamp":
        return casts.text_to_utc(src, on_error=on_error)
    return src


@dataclass(frozen=True)
class StagingModel:
    name: str
    fields: tuple[StagedField, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def typed_fields(self) -> list[StagedField]:
        return [f for f in self.fields if f.kind not in ("text", "keep")]

    def apply(self, raw: DataFrame, on_error: str = "null") -> DataFrame:
        return raw.select(*[typed_column(f, on_error).alias(f.name) for f in self.fields])


_K = StagedField

STG_ACCOUNTS = StagingModel(
    "stg_accounts",
    (
        _K("account_id", "Id"), _K("account_name", "Name"),
        _K("account_number", "AccountNumber"), _K("account_type", "Type"),
        _K("industry", "Industry"), _K("annual_revenue", "AnnualRevenue", "numeric"),
        _K("number_of_employees", "NumberOfEmployees", "integer"),
        _K("website", "Website"), _K("phone", "Phone"), _K("owner_id", "OwnerId"),
        _K("parent_account_id", "ParentId"), _K("billing_city", "BillingCity"),
        _K("billing_state", "BillingState"), _K("billing_country", "BillingCountry"),
        _K("shipping_city", "ShippingCity"), _K("shipping_state", "ShippingState"),
        _K("shipping_country", "ShippingCountry"), _K("is_deleted", "IsDeleted", "boolean"),
        _K("is_active", "Active__c", "boolean"),
        _K("number_of_locations", "NumberofLocations__c", "integer"),
        _K("sla_expiration_date", "SLAExpirationDate__c", "date"),
        _K("systemmodstamp", "SystemModstamp", "timestamp"),
        _K("extracted_at", "extracted_at", "keep"), _K("dag_run_id", "dag_run_id", "keep"),
    ),
)

STG_CONTACTS = StagingModel(
    "stg_contacts",
    (
        _K("contact_id", "Id"), _K("account_id", "AccountId"), _K("first_name", "FirstName"),
        _K("last_name", "LastName"), _K("full_name", "Name"), _K("email", "Email"),
        _K("phone", "Phone"), _K("mobile_phone", "MobilePhone"), _K("title", "Title"),
        _K("department", "Department"), _K("lead_source", "LeadSource"),
        _K("owner_id", "OwnerId"), _K("is_deleted", "IsDeleted", "boolean"),
        _K("created_at", "CreatedDate", "timestamp"),
        _K("last_modified_at", "LastModifiedDate", "timestamp"),
        _K("systemmodstamp", "SystemModstamp", "timestamp"),
        _K("extracted_at", "extracted_at", "keep"), _K("dag_run_id", "dag_run_id", "keep"),
    ),
)

STG_OPPORTUNITIES = StagingModel(
    "stg_opportunities",
    (
        _K("opportunity_id", "Id"), _K("account_id", "AccountId"),
        _K("opportunity_name", "Name"), _K("stage_name", "StageName"),
        _K("amount", "Amount", "numeric"), _K("probability", "Probability", "numeric"),
        _K("close_date", "CloseDate", "date"), _K("opportunity_type", "Type"),
        _K("forecast_category_name", "ForecastCategoryName"),
        _K("is_closed", "IsClosed", "boolean"), _K("is_won", "IsWon", "boolean"),
        _K("lead_source", "LeadSource"), _K("next_step", "NextStep"),
        _K("owner_id", "OwnerId"), _K("currency_iso_code", "CurrencyIsoCode"),
        _K("is_deleted", "IsDeleted", "boolean"),
        _K("created_at", "CreatedDate", "timestamp"),
        _K("last_modified_at", "LastModifiedDate", "timestamp"),
        _K("systemmodstamp", "SystemModstamp", "timestamp"),
        _K("extracted_at", "extracted_at", "keep"), _K("dag_run_id", "dag_run_id", "keep"),
    ),
)

STAGING_MODELS = (STG_ACCOUNTS, STG_CONTACTS, STG_OPPORTUNITIES)


def stg_accounts(raw: DataFrame, on_error: str = "null") -> DataFrame:
    """Typed, renamed account text; one row per raw row (24 columns)."""
    return STG_ACCOUNTS.apply(raw, on_error)


def stg_contacts(raw: DataFrame, on_error: str = "null") -> DataFrame:
    """Typed, renamed contact text; one row per raw row (18 columns)."""
    return STG_CONTACTS.apply(raw, on_error)


def stg_opportunities(raw: DataFrame, on_error: str = "null") -> DataFrame:
    """Typed, renamed opportunity text; one row per raw row (21 columns)."""
    return STG_OPPORTUNITIES.apply(raw, on_error)


@dataclass(frozen=True)
class CurrentModel:
    """A current-state table: its key and the staging columns it keeps."""

    name: str
    key: str
    staging: StagingModel
    dropped: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [c for c in self.staging.columns if c not in self.dropped]

    @property
    def order(self) -> list[Column]:
        """Newest stamp, then newest load, then the other columns in their order.

        Rows tied on stamp and load are equally current.  The further columns
        decide between them, so that any two builds keep the same row.
        """
        decided = (self.key, *self.recency)
        return recency_order(*self.recency, [c for c in self.columns if c not in decided])

    @property
    def recency(self) -> tuple[str, str]:
        return "systemmodstamp", "extracted_at"

    def build(
        self,
        staged: DataFrame,
        target: DataFrame | None = None,
        *,
        lookback: dt.timedelta | None = None,
        propagate_deletes: bool = False,
        any_tied: bool = False,
    ) -> DataFrame:
        """Build or update the table from staged rows, see ``incremental_merge``.

        ``any_tied`` lets any of several equally current rows win.  Ranking then
        needs the two times alone, so a report scans just the columns it reads.
        """
        order = recency_order(*self.recency) if any_tied else self.order
        if propagate_deletes:  # of otherwise equal rows, the deleted one counts
            order = [*order, F.col("is_deleted").desc_nulls_last()]
        return incremental_merge(
            staged,
            [self.key],
            order,
            self.columns,
            target=target,
            lookback=lookback,
            propagate_deletes=propagate_deletes,
        )


CURRENT_ACCOUNTS = CurrentModel(
    "current_accounts", "account_id", STG_ACCOUNTS,
    ("is_deleted", "number_of_locations", "sla_expiration_date", "dag_run_id"),
)
CURRENT_CONTACTS = CurrentModel(
    "current_contacts", "contact_id", STG_CONTACTS,
    ("is_deleted", "created_at", "last_modified_at", "dag_run_id"),
)
CURRENT_OPPORTUNITIES = CurrentModel(
    "current_opportunities", "opportunity_id", STG_OPPORTUNITIES,
    ("is_deleted", "created_at", "last_modified_at", "dag_run_id"),
)


def current_accounts(staged: DataFrame, target: DataFrame | None = None, **options) -> DataFrame:
    """Latest live version per account_id (21 columns, ``row_priority`` last)."""
    return CURRENT_ACCOUNTS.build(staged, target, **options)


def current_contacts(staged: DataFrame, target: DataFrame | None = None, **options) -> DataFrame:
    """Latest live version per contact_id (15 columns, ``row_priority`` last)."""
    return CURRENT_CONTACTS.build(staged, target, **options)


def current_opportunities(staged: DataFrame, target: DataFrame | None = None, **options) -> DataFrame:
    """Latest live version per opportunity_id (18 columns, ``row_priority`` last)."""
    return CURRENT_OPPORTUNITIES.build(staged, target, **options)


def raw_loaded_by(raw: DataFrame, loaded_at: dt.datetime, column: str = "extracted_at") -> DataFrame:
    """The raw table as it stood after the loads up to ``loaded_at``.

    Legacy rows without a load time predate every load and are included.
    """
    return raw.where(F.col(column).isNull() | (F.col(column) <= F.lit(loaded_at)))


def dim_accounts(current: DataFrame) -> DataFrame:
    """Business attributes of every current account, stamps renamed."""
    return current.select(
        "account_id", "account_name", "account_number", "account_type", "industry",
        "annual_revenue", "number_of_employees", "billing_city", "billing_state",
        "billing_country", "is_active",
        F.col("systemmodstamp").alias("source_last_modified_at"),
        F.col("extracted_at").alias("raw_extracted_at"),
    )


def fct_opportunities(current: DataFrame, dim: DataFrame) -> DataFrame:
    """Every current opportunity with its account's name.

    A left equi-join on the exact ``account_id`` text: orphans, 15-character
    ids and NULL keys stay, with a NULL name.  The dimension holds one row
    per account, so the join never multiplies rows; AQE picks broadcast or
    sort-merge from the runtime size and splits a hot account's partition.
    """
    names = dim.select("account_id", "account_name").where(F.col("account_id").isNotNull())
    return current.join(names, on="account_id", how="left").select(
        "opportunity_id", "account_id", "account_name", "opportunity_name", "stage_name",
        "amount", "probability", "close_date", "opportunity_type", "is_closed", "is_won",
        "currency_iso_code",
        F.col("systemmodstamp").alias("source_last_modified_at"),
        F.col("extracted_at").alias("raw_extracted_at"),
    )


# Columns of the daily opportunity snapshot, in table order.
SNAPSHOT_COLUMNS = (
    "opportunity_id", "snapshot_date", "stage_name", "amount", "probability",
    "close_date", "source_last_modified_at",
)


class Warehouse:
    """The first-build models over one set of raw tables, built lazily.

    Each attribute is a DataFrame plan; nothing runs until an action, and
    Catalyst prunes whatever columns a consumer does not read.  With
    ``any_tied`` that holds for ranked models too, see ``CurrentModel.build``.
    """

    def __init__(
        self,
        raw_accounts: DataFrame,
        raw_contacts: DataFrame | None,
        raw_opportunities: DataFrame,
        history_snapshot: DataFrame | None = None,
        any_tied: bool = False,
    ):
        self.raw_accounts = raw_accounts
        self.raw_contacts = raw_contacts
        self.raw_opportunities = raw_opportunities
        self.history_snapshot = history_snapshot
        self.any_tied = any_tied

    def __getitem__(self, name: str) -> DataFrame:
        value = getattr(self, name, None)
        if not isinstance(value, DataFrame):
            raise KeyError(name)
        return value

    def materialized(self) -> "MaterializedWarehouse":
        """The same models, each ranked model computed once and checkpointed.

        For consumers that read every model several times (the check
        report): the ranking windows and the fact join then run once, and
        the checkpoints in the shared folder survive a lost executor.
        """
        return MaterializedWarehouse(self)


    @property
    def stg_accounts(self) -> DataFrame:
        return stg_accounts(self.raw_accounts)

    @property
    def stg_contacts(self) -> DataFrame:
        return stg_contacts(self.raw_contacts)

    @property
    def stg_opportunities(self) -> DataFrame:
        return stg_opportunities(self.raw_opportunities)

    @property
    def current_accounts(self) -> DataFrame:
        return current_accounts(self.stg_accounts, any_tied=self.any_tied)

    @property
    def current_contacts(self) -> DataFrame:
        return current_contacts(self.stg_contacts, any_tied=self.any_tied)

    @property
    def current_opportunities(self) -> DataFrame:
        return current_opportunities(self.stg_opportunities, any_tied=self.any_tied)

    @property
    def dim_accounts(self) -> DataFrame:
        return dim_accounts(self.current_accounts)

    @property
    def fct_opportunities(self) -> DataFrame:
        return fct_opportunities(self.current_opportunities, self.dim_accounts)


class MaterializedWarehouse:
    """Checkpointed current state, dimension and fact of a ``Warehouse``."""

    def __init__(self, base: Warehouse):
        session.ensure_checkpoint_dir(base.raw_accounts.sparkSession)
        self.raw_accounts = base.raw_accounts
        self.raw_contacts = base.raw_contacts
        self.raw_opportunities = base.raw_opportunities
        self.history_snapshot = base.history_snapshot
        self.stg_accounts = base.stg_accounts
        self.stg_contacts = base.stg_contacts
        self.stg_opportunities = base.stg_opportunities
        self.current_accounts = base.current_accounts.checkpoint(eager=True)
        self.current_contacts = base.current_contacts.checkpoint(eager=True)
        self.current_opportunities = base.current_opportunities.checkpoint(eager=True)
        self.dim_accounts = dim_accounts(self.current_accounts)
        self.fct_opportunities = fct_opportunities(self.current_opportunities, self.dim_accounts).checkpoint(
            eager=True
        )

    def __getitem__(self, name: str) -> DataFrame:
        value = getattr(self, name, None)
        if not isinstance(value, DataFrame):
            raise KeyError(name)
        return value
