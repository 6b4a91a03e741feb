WITH latest AS (
  SELECT max(m) AS latest_raw_marker FROM (
    SELECT max(extracted_at) AS m FROM raw_accounts
    UNION ALL SELECT max(extracted_at) FROM raw_contacts
    UNION ALL SELECT max(extracted_at) FROM raw_opportunities
  )
)
SELECT 'crm_warehouse_refresh' AS pipeline_name, latest_raw_marker, latest_raw_marker AS stored_marker,
       false AS should_run
FROM latest
