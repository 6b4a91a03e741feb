WITH per_day AS (
  SELECT opportunity_id, snapshot_date, count(*) AS n, any_value(stage_name) AS stage_name
  FROM history WHERE opportunity_id IS NOT NULL
  GROUP BY opportunity_id, snapshot_date
), pairs AS (
  SELECT n, stage_name,
         lag(n) OVER w AS previous_n, lag(stage_name) OVER w AS old_stage
  FROM per_day
  WINDOW w AS (PARTITION BY opportunity_id ORDER BY snapshot_date)
)
SELECT old_stage AS from_stage, stage_name AS to_stage, count(*) AS transitions
FROM pairs
WHERE n = 1 AND previous_n = 1 AND old_stage IS DISTINCT FROM stage_name
GROUP BY old_stage, stage_name
