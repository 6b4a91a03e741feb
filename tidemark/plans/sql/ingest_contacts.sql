WITH bound AS (
  SELECT CAST(date_trunc('second', last_systemmodstamp - INTERVAL 10 MINUTE) AS TIMESTAMPTZ) AS b
  FROM sync_watermarks WHERE sf_object = 'Contact'
),
batch AS (
  SELECT
    "Id" AS "Id",
    "AccountId" AS "AccountId",
    "FirstName" AS "FirstName",
    "LastName" AS "LastName",
    "Name" AS "Name",
    "Email" AS "Email",
    "Phone" AS "Phone",
    "MobilePhone" AS "MobilePhone",
    "Title" AS "Title",
    "Department" AS "Department",
    "LeadSource" AS "LeadSource",
    "MailingStreet" AS "MailingStreet",
    "MailingCity" AS "MailingCity",
    "MailingState" AS "MailingState",
    "MailingPostalCode" AS "MailingPostalCode",
    "MailingCountry" AS "MailingCountry",
    "OwnerId" AS "OwnerId",
    CAST("IsDeleted" AS VARCHAR) AS "IsDeleted",
    "CreatedDate" AS "CreatedDate",
    "LastModifiedDate" AS "LastModifiedDate",
    "SystemModstamp" AS "SystemModstamp",
    "Level__c" AS "Level__c",
    CAST(NULL AS VARCHAR) AS "Languages__c",
    TIMESTAMPTZ '2026-03-14 02:00:00+00' AS extracted_at,
    'scheduled__2026-03-13T02:00:00+00:00' AS dag_run_id
  FROM contact_feed f
  WHERE try_cast(nullif(f.SystemModstamp, '') AS TIMESTAMPTZ) > (SELECT b FROM bound)
)
SELECT * FROM raw_contacts r
WHERE NOT EXISTS (SELECT 1 FROM batch WHERE batch.Id = r.Id)
UNION ALL
SELECT * FROM batch
