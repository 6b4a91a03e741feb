SELECT model, column_name, raw_populated, typed_populated,
       CASE WHEN raw_populated = 0 THEN 0.0 ELSE 1 - CAST(typed_populated AS DOUBLE) / raw_populated END AS failure_ratio
FROM (
  SELECT 'stg_accounts' AS model, 'annual_revenue' AS column_name,
         (SELECT count(*) FROM raw_accounts WHERE "AnnualRevenue" IS NOT NULL AND "AnnualRevenue" <> '') AS raw_populated,
         (SELECT count(annual_revenue) FROM stg_accounts) AS typed_populated
  UNION ALL
  SELECT 'stg_accounts' AS model, 'number_of_employees' AS column_name,
         (SELECT count(*) FROM raw_accounts WHERE "NumberOfEmployees" IS NOT NULL AND "NumberOfEmployees" <> '') AS raw_populated,
         (SELECT count(number_of_employees) FROM stg_accounts) AS typed_populated
  UNION ALL
  SELECT 'stg_accounts' AS model, 'is_deleted' AS column_name,
         (SELECT count(*) FROM raw_accounts WHERE "IsDeleted" IS NOT NULL AND "IsDeleted" <> '') AS raw_populated,
         (SELECT count(is_deleted) FROM stg_accounts) AS typed_populated
  UNION ALL
  SELECT 'stg_accounts' AS model, 'is_active' AS column_name,
         (SELECT count(*) FROM raw_accounts WHERE "Active__c" IS NOT NULL AND "Active__c" <> '') AS raw_populated,
         (SELECT count(is_active) FROM stg_accounts) AS typed_populated
  UNION ALL
  SELECT 'stg_accounts' AS model, 'number_of_locations' AS column_name,
         (SELECT count(*) FROM raw_accounts WHERE "NumberofLocations__c" IS NOT NULL AND "NumberofLocations__c" <> '') AS raw_populated,
         (SELECT count(number_of_locations) FROM stg_accounts) AS typed_populated
  UNION ALL
  SELECT 'stg_accounts' AS model, 'sla_expiration_date' AS column_name,
         (SELECT count(*) FROM raw_accounts WHERE "SLAExpirationDate__c" IS NOT NULL AND "SLAExpirationDate__c" <> '') AS raw_populated,
         (SELECT count(sla_expiration_date) FROM stg_accounts) AS typed_populated
  UNION ALL
  SELECT 'stg_accounts' AS model, 'systemmodstamp' AS column_name,
         (SELECT count(*) FROM raw_accounts WHERE "SystemModstamp" IS NOT NULL AND "SystemModstamp" <> '') AS raw_populated,
         (SELECT count(systemmodstamp) FROM stg_accounts) AS typed_populated
  UNION ALL
  SELECT 'stg_contacts' AS model, 'is_deleted' AS column_name,
         (SELECT count(*) FROM raw_contacts WHERE "IsDeleted" IS NOT NULL AND "IsDeleted" <> '') AS raw_populated,
         (SELECT count(is_deleted) FROM stg_contacts) AS typed_populated
  UNION ALL
  SELECT 'stg_contacts' AS model, 'created_at' AS column_name,
         (SELECT count(*) FROM raw_contacts WHERE "CreatedDate" IS NOT NULL AND "CreatedDate" <> '') AS raw_populated,
         (SELECT count(created_at) FROM stg_contacts) AS typed_populated
  UNION ALL
  SELECT 'stg_contacts' AS model, 'last_modified_at' AS column_name,
         (SELECT count(*) FROM raw_contacts WHERE "LastModifiedDate" IS NOT NULL AND "LastModifiedDate" <> '') AS raw_populated,
         (SELECT count(last_modified_at) FROM stg_contacts) AS typed_populated
  UNION ALL
  SELECT 'stg_contacts' AS model, 'systemmodstamp' AS column_name,
         (SELECT count(*) FROM raw_contacts WHERE "SystemModstamp" IS NOT NULL AND "SystemModstamp" <> '') AS raw_populated,
         (SELECT count(systemmodstamp) FROM stg_contacts) AS typed_populated
  UNION ALL
  SELECT 'stg_opportunities' AS model, 'amount' AS column_name,
         (SELECT count(*) FROM raw_opportunities WHERE "Amount" IS NOT NULL AND "Amount" <> '') AS raw_populated,
         (SELECT count(amount) FROM stg_opportunities) AS typed_populated
  UNION ALL
  SELECT 'stg_opportunities' AS model, 'probability' AS column_name,
         (SELECT count(*) FROM raw_opportunities WHERE "Probability" IS NOT NULL AND "Probability" <> '') AS raw_populated,
         (SELECT count(probability) FROM stg_opportunities) AS typed_populated
  UNION ALL
  SELECT 'stg_opportunities' AS model, 'close_date' AS column_name,
         (SELECT count(*) FROM raw_opportunities WHERE "CloseDate" IS NOT NULL AND "CloseDate" <> '') AS raw_populated,
         (SELECT count(close_date) FROM stg_opportunities) AS typed_populated
  UNION ALL
  SELECT 'stg_opportunities' AS model, 'is_closed' AS column_name,
         (SELECT count(*) FROM raw_opportunities WHERE "IsClosed" IS NOT NULL AND "IsClosed" <> '') AS raw_populated,
         (SELECT count(is_closed) FROM stg_opportunities) AS typed_populated
  UNION ALL
  SELECT 'stg_opportunities' AS model, 'is_won' AS column_name,
         (SELECT count(*) FROM raw_opportunities WHERE "IsWon" IS NOT NULL AND "IsWon" <> '') AS raw_populated,
         (SELECT count(is_won) FROM stg_opportunities) AS typed_populated
  UNION ALL
  SELECT 'stg_opportunities' AS model, 'is_deleted' AS column_name,
         (SELECT count(*) FROM raw_opportunities WHERE "IsDeleted" IS NOT NULL AND "IsDeleted" <> '') AS raw_populated,
         (SELECT count(is_deleted) FROM stg_opportunities) AS typed_populated
  UNION ALL
  SELECT 'stg_opportunities' AS model, 'created_at' AS column_name,
         (SELECT count(*) FROM raw_opportunities WHERE "CreatedDate" IS NOT NULL AND "CreatedDate" <> '') AS raw_populated,
         (SELECT count(created_at) FROM stg_opportunities) AS typed_populated
  UNION ALL
  SELECT 'stg_opportunities' AS model, 'last_modified_at' AS column_name,
         (SELECT count(*) FROM raw_opportunities WHERE "LastModifiedDate" IS NOT NULL AND "LastModifiedDate" <> '') AS raw_populated,
         (SELECT count(last_modified_at) FROM stg_opportunities) AS typed_populated
  UNION ALL
  SELECT 'stg_opportunities' AS model, 'systemmodstamp' AS column_name,
         (SELECT count(*) FROM raw_opportunities WHERE "SystemModstamp" IS NOT NULL AND "SystemModstamp" <> '') AS raw_populated,
         (SELECT count(systemmodstamp) FROM stg_opportunities) AS typed_populated
)
