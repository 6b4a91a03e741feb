WITH latest AS (
  SELECT max(m) AS latest_raw_marker FROM (
    SELECT max(extracted_at) AS m FROM raw_accounts
    UNION ALL SELECT max(extracted_at) FROM raw_contacts
    UNION ALL SELECT max(extracted_at) FROM raw_opportunities
  )
)
SELECT pipeline_name, last_raw_marker, updated_at FROM refresh_markers
WHERE pipeline_name <> 'crm_warehouse_refresh' OR (SELECT latest_raw_marker FROM latest) IS NULL
UNION ALL
SELECT 'crm_warehouse_refresh', latest_raw_marker, TIMESTAMPTZ '2026-02-14 03:20:00+00'
FROM latest WHERE latest_raw_marker IS NOT NULL
