WITH per_day AS (
  SELECT snapshot_date,
         count(*) FILTER (WHERE stage_name IS NOT NULL AND stage_name NOT IN ('Closed Won', 'Closed Lost')) AS open_count,
         CAST(round(coalesce(sum(amount) FILTER (WHERE stage_name IS NOT NULL AND stage_name NOT IN ('Closed Won', 'Closed Lost')), 0), 2) AS DECIMAL(38, 2)) AS open_amount,
         CAST(round(coalesce(sum(amount * probability) FILTER (WHERE stage_name IS NOT NULL AND stage_name NOT IN ('Closed Won', 'Closed Lost')) * 0.01, 0), 2) AS DECIMAL(38, 2)) AS weighted_amount
  FROM history
  GROUP BY snapshot_date
)
SELECT snapshot_date, open_count, open_amount, weighted_amount,
       lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
       CAST(open_amount - lag(open_amount) OVER (ORDER BY snapshot_date) AS DECIMAL(38, 2)) AS change_open_amount
FROM per_day
