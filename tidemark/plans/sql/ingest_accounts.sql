WITH bound AS (
  SELECT CAST(date_trunc('second', last_systemmodstamp - INTERVAL 10 MINUTE) AS TIMESTAMPTZ) AS b
  FROM sync_watermarks WHERE sf_object = 'Account'
),
batch AS (
  SELECT
    "Id" AS "Id",
    "Name" AS "Name",
    "AccountNumber" AS "AccountNumber",
    "Type" AS "Type",
    "Industry" AS "Industry",
    CASE WHEN CAST("AnnualRevenue" AS VARCHAR) LIKE '%e%'
         THEN regexp_replace(regexp_replace(CAST(CAST("AnnualRevenue" AS DECIMAL(38, 10)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '')
         ELSE regexp_replace(CAST("AnnualRevenue" AS VARCHAR), '\.0$', '') END AS "AnnualRevenue",
    CAST("NumberOfEmployees" AS VARCHAR) AS "NumberOfEmployees",
    "Website" AS "Website",
    "Phone" AS "Phone",
    "OwnerId" AS "OwnerId",
    "ParentId" AS "ParentId",
    "BillingStreet" AS "BillingStreet",
    "BillingCity" AS "BillingCity",
    "BillingState" AS "BillingState",
    "BillingPostalCode" AS "BillingPostalCode",
    "BillingCountry" AS "BillingCountry",
    "ShippingStreet" AS "ShippingStreet",
    "ShippingCity" AS "ShippingCity",
    "ShippingState" AS "ShippingState",
    "ShippingPostalCode" AS "ShippingPostalCode",
    "ShippingCountry" AS "ShippingCountry",
    CAST("IsDeleted" AS VARCHAR) AS "IsDeleted",
    "CreatedDate" AS "CreatedDate",
    "LastModifiedDate" AS "LastModifiedDate",
    "SystemModstamp" AS "SystemModstamp",
    "CustomerPriority__c" AS "CustomerPriority__c",
    "SLA__c" AS "SLA__c",
    "Active__c" AS "Active__c",
    CASE WHEN CAST("NumberofLocations__c" AS VARCHAR) LIKE '%e%'
         THEN regexp_replace(regexp_replace(CAST(CAST("NumberofLocations__c" AS DECIMAL(38, 10)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '')
         ELSE regexp_replace(CAST("NumberofLocations__c" AS VARCHAR), '\.0$', '') END AS "NumberofLocations__c",
    "UpsellOpportunity__c" AS "UpsellOpportunity__c",
    "SLASerialNumber__c" AS "SLASerialNumber__c",
    "SLAExpirationDate__c" AS "SLAExpirationDate__c",
    TIMESTAMPTZ '2026-03-14 02:00:00+00' AS extracted_at,
    'scheduled__2026-03-13T02:00:00+00:00' AS dag_run_id
  FROM account_feed f
  WHERE try_cast(nullif(f.SystemModstamp, '') AS TIMESTAMPTZ) > (SELECT b FROM bound)
)
SELECT * FROM raw_accounts r
WHERE NOT EXISTS (SELECT 1 FROM batch WHERE batch.Id = r.Id)
UNION ALL
SELECT * FROM batch
