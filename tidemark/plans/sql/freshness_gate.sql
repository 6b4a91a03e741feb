WITH latest AS (
  SELECT max(m) AS latest_raw_marker FROM (
    SELECT max(extracted_at) AS m FROM raw_accounts
    UNION ALL SELECT max(extracted_at) FROM raw_contacts
    UNION ALL SELECT max(extracted_at) FROM raw_opportunities
  )
), stored AS (
  SELECT max(last_raw_marker) AS stored_marker FROM refresh_markers WHERE pipeline_name = 'crm_warehouse_refresh'
)
SELECT 'crm_warehouse_refresh' AS pipeline_name, latest_raw_marker, stored_marker,
       CASE WHEN latest_raw_marker IS NULL THEN false
            WHEN stored_marker IS NULL THEN true
            ELSE latest_raw_marker > stored_marker END AS should_run
FROM latest, stored
