"""Field contracts of the three CRM objects.

A contract is the ordered list of source fields a load keeps.  The raw tables
hold exactly these fields, as text, in this order, followed by the two audit
columns.  ``Id`` and ``SystemModstamp`` must be offered by every source,
because the load keys on the first and cuts increments on the second.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Audit columns appended to every raw table: load time and load run id.
EXTRACTED_AT = "extracted_at"
RUN_ID = "dag_run_id"

# Fields every source must offer.
REQUIRED_FIELDS = ("Id", "SystemModstamp")


@dataclass(frozen=True)
class ObjectSpec:
    """One CRM object: its source name, contract fields and raw table."""

    sf_object: str
    fields: tuple[str, ...]
    raw_table: str
    key: str = "Id"
    stamp: str = "SystemModstamp"

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return (*self.fields, EXTRACTED_AT, RUN_ID)

    def raw_schema(self) -> T.StructType:
        """Schema of the landed raw table: text fields plus audit columns."""
        return T.StructType(
            [T.StructField(f, T.StringType(), True) for f in self.fields]
            + [
                T.StructField(EXTRACTED_AT, T.TimestampType(), True),
                T.StructField(RUN_ID, T.StringType(), True),
            ]
        )


# Account contract fields, in contract order (32).
ACCOUNT = ObjectSpec(
    sf_object="Account",
    raw_table="raw_accounts",
    fields=(
        "Id", "Name", "AccountNumber", "Type", "Industry", "AnnualRevenue",
        "NumberOfEmployees", "Website", "Phone", "OwnerId", "ParentId",
        "BillingStreet", "BillingCity", "BillingState", "BillingPostalCode",
        "BillingCountry", "ShippingStreet", "ShippingCity", "ShippingState",
        "ShippingPostalCode", "ShippingCountry", "IsDeleted", "CreatedDate",
        "LastModifiedDate", "SystemModstamp", "CustomerPriority__c", "SLA__c",
        "Active__c", "NumberofLocations__c", "UpsellOpportunity__c",
        "SLASerialNumber__c", "SLAExpirationDate__c",
    ),
)

# Contact contract fields, in contract order (23).
CONTACT = ObjectSpec(
    sf_object="Contact",
    raw_table="raw_contacts",
    fields=(
        "Id", "AccountId", "FirstName", "LastName", "Name", "Email", "Phone",
        "MobilePhone", "Title", "Department", "LeadSource", "MailingStreet",
        "MailingCity", "MailingState", "MailingPostalCode", "MailingCountry",
        "OwnerId", "IsDeleted", "CreatedDate", "LastModifiedDate",
        "SystemModstamp", "Level__c", "Languages__c",
    ),
)

# Opportunity contract fields, in contract order (25).
OPPORTUNITY = ObjectSpec(
    sf_object="Opportunity",
    raw_table="raw_opportunities",
    fields=(
        "Id", "AccountId", "Name", "StageName", "Amount", "Probability",
        "CloseDate", "Type", "ForecastCategoryName", "IsClosed", "IsWon",
        "LeadSource", "NextStep", "CampaignId", "OwnerId", "CurrencyIsoCode",
        "IsDeleted", "CreatedDate", "LastModifiedDate", "SystemModstamp",
        "DeliveryInstallationStatus__c", "TrackingNumber__c", "OrderNumber__c",
        "CurrentGenerators__c", "MainCompetitors__c",
    ),
)

OBJECTS = (ACCOUNT, CONTACT, OPPORTUNITY)

# Source export table for each object.
FEED_TABLES = {
    "Account": "account_feed",
    "Contact": "contact_feed",
    "Opportunity": "opportunity_feed",
}

# Accepted account types, in the order the checks list them.
ACCEPTED_ACCOUNT_TYPES = (
    "Customer - Direct", "Customer - Channel", "Prospect", "Partner", "Other",
)

# Accepted opportunity stages, in pipeline order.
ACCEPTED_STAGES = (
    "Prospecting", "Qualification", "Needs Analysis", "Value Proposition",
    "Id. Decision Makers", "Proposal/Price Quote", "Negotiation/Review",
    "Closed Won", "Closed Lost",
)

# Stages that end a deal.
CLOSED_STAGES = ("Closed Won", "Closed Lost")


def spec_for(sf_object: str) -> ObjectSpec:
    for spec in OBJECTS:
        if spec.sf_object == sf_object:
            return spec
    raise KeyError(sf_object)
