WITH dates AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
  FROM (SELECT DISTINCT snapshot_date FROM history)
), deals AS (
  SELECT coalesce('id ' || opportunity_id, 'none') AS deal, snapshot_date,
         sum(coalesce(amount, 0)) FILTER (WHERE stage_name NOT IN ('Closed Won', 'Closed Lost')) AS amount,
         coalesce(bool_or(stage_name = 'Closed Won'), false) AS is_won, coalesce(bool_or(stage_name = 'Closed Lost'), false) AS is_lost
  FROM history GROUP BY ALL
), pairs AS (
  SELECT d.snapshot_date, d.previous_date, b.amount AS before, a.amount AS after,
         coalesce(a.is_won, false) AS is_won, coalesce(a.is_lost, false) AS is_lost
  FROM dates d CROSS JOIN (SELECT DISTINCT deal FROM deals) k
  LEFT JOIN deals b ON b.deal = k.deal AND b.snapshot_date = d.previous_date
  LEFT JOIN deals a ON a.deal = k.deal AND a.snapshot_date = d.snapshot_date
  WHERE d.previous_date IS NOT NULL
)
SELECT snapshot_date, previous_date,
       CAST(coalesce(sum(before), 0) AS DECIMAL(38, 9)) AS opening_amount,
       CAST(coalesce(sum(after) FILTER (WHERE before IS NULL), 0) AS DECIMAL(38, 9)) AS added,
       CAST(coalesce(sum(after - before) FILTER (WHERE after > before), 0) AS DECIMAL(38, 9)) AS raised,
       CAST(coalesce(sum(after - before) FILTER (WHERE after < before), 0) AS DECIMAL(38, 9)) AS lowered,
       CAST(coalesce(-sum(before) FILTER (WHERE after IS NULL AND is_won), 0) AS DECIMAL(38, 9)) AS won,
       CAST(coalesce(-sum(before) FILTER (WHERE after IS NULL AND NOT is_won AND is_lost), 0) AS DECIMAL(38, 9)) AS lost,
       CAST(coalesce(-sum(before) FILTER (WHERE after IS NULL AND NOT is_won AND NOT is_lost), 0) AS DECIMAL(38, 9)) AS dropped,
       CAST(coalesce(sum(after), 0) AS DECIMAL(38, 9)) AS closing_amount
FROM pairs GROUP BY snapshot_date, previous_date
