WITH new_rows AS (
  SELECT opportunity_id, DATE '2026-02-13' AS snapshot_date, stage_name, amount, probability,
         close_date, source_last_modified_at
  FROM fct_opportunities
)
SELECT opportunity_id, snapshot_date, stage_name, amount, probability, close_date, source_last_modified_at
FROM opportunity_snapshots h
WHERE NOT EXISTS (
  SELECT 1 FROM new_rows n WHERE n.opportunity_id = h.opportunity_id AND n.snapshot_date = h.snapshot_date
)
UNION ALL
SELECT * FROM new_rows
