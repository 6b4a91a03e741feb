-- Warehouse models as CTEs over the raw tables, in DuckDB SQL.  They state
-- the same typing, ranking and joins as the DataFrame models and are
-- prepended to every reference query.
stg_accounts AS (
  SELECT
    Id AS account_id, Name AS account_name, AccountNumber AS account_number,
    Type AS account_type, Industry AS industry,
    CASE WHEN regexp_full_match(nullif(AnnualRevenue, ''), '-?[0-9]+(\.[0-9]+)?')
         THEN try_cast(AnnualRevenue AS DECIMAL(38, 9)) END AS annual_revenue,
    CASE WHEN regexp_full_match(nullif(NumberOfEmployees, ''), '-?[0-9]+')
         THEN try_cast(NumberOfEmployees AS INTEGER) END AS number_of_employees,
    Website AS website, Phone AS phone, OwnerId AS owner_id, ParentId AS parent_account_id,
    BillingCity AS billing_city, BillingState AS billing_state, BillingCountry AS billing_country,
    ShippingCity AS shipping_city, ShippingState AS shipping_state, ShippingCountry AS shipping_country,
    CASE WHEN lower(IsDeleted) IN ('true', 't', '1', 'yes', 'y') THEN true
         WHEN lower(IsDeleted) IN ('false', 'f', '0', 'no', 'n') THEN false END AS is_deleted,
    CASE WHEN lower(Active__c) IN ('true', 't', '1', 'yes', 'y') THEN true
         WHEN lower(Active__c) IN ('false', 'f', '0', 'no', 'n') THEN false END AS is_active,
    CASE WHEN regexp_full_match(nullif(NumberofLocations__c, ''), '-?[0-9]+')
         THEN try_cast(NumberofLocations__c AS INTEGER) END AS number_of_locations,
    CAST(try_strptime(nullif(SLAExpirationDate__c, ''), '%Y-%m-%d') AS DATE) AS sla_expiration_date,
    try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) AS systemmodstamp,
    extracted_at, dag_run_id
  FROM raw_accounts
),
stg_contacts AS (
  SELECT
    Id AS contact_id, AccountId AS account_id, FirstName AS first_name, LastName AS last_name,
    Name AS full_name, Email AS email, Phone AS phone, MobilePhone AS mobile_phone, Title AS title,
    Department AS department, LeadSource AS lead_source, OwnerId AS owner_id,
    CASE WHEN lower(IsDeleted) IN ('true', 't', '1', 'yes', 'y') THEN true
         WHEN lower(IsDeleted) IN ('false', 'f', '0', 'no', 'n') THEN false END AS is_deleted,
    try_cast(nullif(CreatedDate, '') AS TIMESTAMPTZ) AS created_at,
    try_cast(nullif(LastModifiedDate, '') AS TIMESTAMPTZ) AS last_modified_at,
    try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) AS systemmodstamp,
    extracted_at, dag_run_id
  FROM raw_contacts
),
stg_opportunities AS (
  SELECT
    Id AS opportunity_id, AccountId AS account_id, Name AS opportunity_name, StageName AS stage_name,
    CASE WHEN regexp_full_match(nullif(Amount, ''), '-?[0-9]+(\.[0-9]+)?')
         THEN try_cast(Amount AS DECIMAL(38, 9)) END AS amount,
    CASE WHEN regexp_full_match(nullif(Probability, ''), '-?[0-9]+(\.[0-9]+)?')
         THEN try_cast(Probability AS DECIMAL(38, 9)) END AS probability,
    CAST(try_strptime(nullif(CloseDate, ''), '%Y-%m-%d') AS DATE) AS close_date,
    Type AS opportunity_type, ForecastCategoryName AS forecast_category_name,
    CASE WHEN lower(IsClosed) IN ('true', 't', '1', 'yes', 'y') THEN true
         WHEN lower(IsClosed) IN ('false', 'f', '0', 'no', 'n') THEN false END AS is_closed,
    CASE WHEN lower(IsWon) IN ('true', 't', '1', 'yes', 'y') THEN true
         WHEN lower(IsWon) IN ('false', 'f', '0', 'no', 'n') THEN false END AS is_won,
    LeadSource AS lead_source, NextStep AS next_step, OwnerId AS owner_id,
    CurrencyIsoCode AS currency_iso_code,
    CASE WHEN lower(IsDeleted) IN ('true', 't', '1', 'yes', 'y') THEN true
         WHEN lower(IsDeleted) IN ('false', 'f', '0', 'no', 'n') THEN false END AS is_deleted,
    try_cast(nullif(CreatedDate, '') AS TIMESTAMPTZ) AS created_at,
    try_cast(nullif(LastModifiedDate, '') AS TIMESTAMPTZ) AS last_modified_at,
    try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) AS systemmodstamp,
    extracted_at, dag_run_id
  FROM raw_opportunities
),
current_accounts AS (
  SELECT account_id, account_name, account_number, account_type, industry, annual_revenue,
         number_of_employees, website, phone, owner_id, parent_account_id, billing_city,
         billing_state, billing_country, shipping_city, shipping_state, shipping_country,
         is_active, systemmodstamp, extracted_at, CAST(1 AS BIGINT) AS row_priority
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY account_id
      ORDER BY systemmodstamp DESC NULLS LAST, extracted_at DESC NULLS FIRST,
               account_name NULLS FIRST, account_number NULLS FIRST, account_type NULLS FIRST,
               industry NULLS FIRST, annual_revenue NULLS FIRST, number_of_employees NULLS FIRST,
               website NULLS FIRST, phone NULLS FIRST, owner_id NULLS FIRST,
               parent_account_id NULLS FIRST, billing_city NULLS FIRST, billing_state NULLS FIRST,
               billing_country NULLS FIRST, shipping_city NULLS FIRST, shipping_state NULLS FIRST,
               shipping_country NULLS FIRST, is_active NULLS FIRST) AS rn
    FROM stg_accounts WHERE NOT coalesce(is_deleted, false)
  ) WHERE rn = 1
),
current_contacts AS (
  SELECT contact_id, account_id, first_name, last_name, full_name, email, phone, mobile_phone,
         title, department, lead_source, owner_id, systemmodstamp, extracted_at,
         CAST(1 AS BIGINT) AS row_priority
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY contact_id
      ORDER BY systemmodstamp DESC NULLS LAST, extracted_at DESC NULLS FIRST,
               account_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST,
               full_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST,
               mobile_phone NULLS FIRST, title NULLS FIRST, department NULLS FIRST,
               lead_source NULLS FIRST, owner_id NULLS FIRST) AS rn
    FROM stg_contacts WHERE NOT coalesce(is_deleted, false)
  ) WHERE rn = 1
),
current_opportunities AS (
  SELECT opportunity_id, account_id, opportunity_name, stage_name, amount, probability, close_date,
         opportunity_type, forecast_category_name, is_closed, is_won, lead_source, next_step,
         owner_id, currency_iso_code, systemmodstamp, extracted_at, CAST(1 AS BIGINT) AS row_priority
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY opportunity_id
      ORDER BY systemmodstamp DESC NULLS LAST, extracted_at DESC NULLS FIRST,
               account_id NULLS FIRST, opportunity_name NULLS FIRST, stage_name NULLS FIRST,
               amount NULLS FIRST, probability NULLS FIRST, close_date NULLS FIRST,
               opportunity_type NULLS FIRST, forecast_category_name NULLS FIRST,
               is_closed NULLS FIRST, is_won NULLS FIRST, lead_source NULLS FIRST,
               next_step NULLS FIRST, owner_id NULLS FIRST, currency_iso_code NULLS FIRST) AS rn
    FROM stg_opportunities WHERE NOT coalesce(is_deleted, false)
  ) WHERE rn = 1
),
dim_accounts AS (
  SELECT account_id, account_name, account_number, account_type, industry, annual_revenue,
         number_of_employees, billing_city, billing_state, billing_country, is_active,
         systemmodstamp AS source_last_modified_at, extracted_at AS raw_extracted_at
  FROM current_accounts
),
fct_opportunities AS (
  SELECT o.opportunity_id, o.account_id, d.account_name, o.opportunity_name, o.stage_name,
         o.amount, o.probability, o.close_date, o.opportunity_type, o.is_closed, o.is_won,
         o.currency_iso_code, o.systemmodstamp AS source_last_modified_at,
         o.extracted_at AS raw_extracted_at
  FROM current_opportunities o LEFT JOIN dim_accounts d ON o.account_id = d.account_id
),
history AS (
  SELECT DISTINCT * FROM opportunity_snapshots
)
