WITH per_day AS (
  SELECT opportunity_id, snapshot_date, count(*) AS n, any_value(amount) AS amount,
         any_value(stage_name) AS stage_name
  FROM history WHERE opportunity_id IS NOT NULL
  GROUP BY opportunity_id, snapshot_date
), pairs AS (
  SELECT *,
         lag(snapshot_date) OVER w AS previous_date, lag(n) OVER w AS previous_n,
         lag(amount) OVER w AS old_amount, lag(stage_name) OVER w AS old_stage
  FROM per_day
  WINDOW w AS (PARTITION BY opportunity_id ORDER BY snapshot_date)
), changes AS (
  SELECT opportunity_id, snapshot_date, previous_date, old_amount, amount AS new_amount,
         CAST(amount - old_amount AS DECIMAL(38, 9)) AS change, old_stage, stage_name AS new_stage
  FROM pairs
  WHERE n = 1 AND previous_n = 1 AND amount IS NOT NULL AND old_amount IS NOT NULL
    AND amount <> old_amount
)
SELECT CAST(row_number() OVER (ORDER BY abs(change) DESC, opportunity_id, snapshot_date) AS INTEGER) AS rank,
       opportunity_id, snapshot_date, previous_date, old_amount, new_amount, change, old_stage, new_stage
FROM changes
QUALIFY rank <= 20
