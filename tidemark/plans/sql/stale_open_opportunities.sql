SELECT opportunity_id, account_name, stage_name, amount, source_last_modified_at,
       CAST((epoch_us(TIMESTAMPTZ '2026-02-14 03:00:00+00') - epoch_us(source_last_modified_at)) // 86400000000 AS INTEGER) AS days_since_change
FROM fct_opportunities
WHERE is_closed = false
  AND (source_last_modified_at IS NULL
       OR source_last_modified_at < TIMESTAMPTZ '2026-02-14 03:00:00+00' - INTERVAL 30 DAY)
