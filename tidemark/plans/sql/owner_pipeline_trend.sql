WITH owned AS (
  SELECT h.*, o.owner_id, h.stage_name IS NOT NULL AND h.stage_name NOT IN ('Closed Won', 'Closed Lost') AS is_open
  FROM history h LEFT JOIN current_opportunities o ON o.opportunity_id = h.opportunity_id
), grid AS (
  SELECT * FROM (SELECT DISTINCT snapshot_date FROM owned) CROSS JOIN (SELECT DISTINCT owner_id FROM owned)
), per_day AS (
  SELECT g.snapshot_date, g.owner_id, count(*) FILTER (WHERE is_open) AS open_count,
         CAST(round(coalesce(sum(amount) FILTER (WHERE is_open), 0), 2) AS DECIMAL(38, 2)) AS open_amount,
         CAST(round(coalesce(sum(amount * probability) FILTER (WHERE is_open) * 0.01, 0), 2) AS DECIMAL(38, 2)) AS weighted_amount
  FROM grid g LEFT JOIN owned o ON o.snapshot_date = g.snapshot_date AND o.owner_id IS NOT DISTINCT FROM g.owner_id
  GROUP BY g.snapshot_date, g.owner_id
)
SELECT *, lag(snapshot_date) OVER w AS previous_date,
       CAST(open_amount - lag(open_amount) OVER w AS DECIMAL(38, 2)) AS change_open_amount
FROM per_day
WINDOW w AS (PARTITION BY owner_id ORDER BY snapshot_date)
