WITH batch AS (
  SELECT
    "Id" AS "Id",
    "AccountId" AS "AccountId",
    "Name" AS "Name",
    "StageName" AS "StageName",
    CASE WHEN CAST("Amount" AS VARCHAR) LIKE '%e%'
         THEN regexp_replace(regexp_replace(CAST(CAST("Amount" AS DECIMAL(38, 10)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '')
         ELSE regexp_replace(CAST("Amount" AS VARCHAR), '\.0$', '') END AS "Amount",
    CASE WHEN CAST("Probability" AS VARCHAR) LIKE '%e%'
         THEN regexp_replace(regexp_replace(CAST(CAST("Probability" AS DECIMAL(38, 10)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '')
         ELSE regexp_replace(CAST("Probability" AS VARCHAR), '\.0$', '') END AS "Probability",
    "CloseDate" AS "CloseDate",
    "Type" AS "Type",
    "ForecastCategoryName" AS "ForecastCategoryName",
    CAST("IsClosed" AS VARCHAR) AS "IsClosed",
    CAST("IsWon" AS VARCHAR) AS "IsWon",
    "LeadSource" AS "LeadSource",
    "NextStep" AS "NextStep",
    "CampaignId" AS "CampaignId",
    "OwnerId" AS "OwnerId",
    CAST(NULL AS VARCHAR) AS "CurrencyIsoCode",
    CAST("IsDeleted" AS VARCHAR) AS "IsDeleted",
    "CreatedDate" AS "CreatedDate",
    "LastModifiedDate" AS "LastModifiedDate",
    "SystemModstamp" AS "SystemModstamp",
    "DeliveryInstallationStatus__c" AS "DeliveryInstallationStatus__c",
    "TrackingNumber__c" AS "TrackingNumber__c",
    "OrderNumber__c" AS "OrderNumber__c",
    "CurrentGenerators__c" AS "CurrentGenerators__c",
    "MainCompetitors__c" AS "MainCompetitors__c",
    TIMESTAMPTZ '2026-03-14 02:00:00+00' AS extracted_at,
    'scheduled__2026-03-13T02:00:00+00:00' AS dag_run_id
  FROM opportunity_feed f
  
)
SELECT * FROM batch
