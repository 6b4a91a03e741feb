WITH days AS (
  SELECT opportunity_id, snapshot_date, any_value(stage_name) AS stage_name
  FROM opportunity_snapshots WHERE opportunity_id IS NOT NULL AND stage_name IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT stage_name) = 1
), begun AS (
  SELECT * FROM days
  QUALIFY lag(stage_name) OVER (PARTITION BY opportunity_id ORDER BY snapshot_date) IS DISTINCT FROM stage_name
), stays AS (
  SELECT stage_name, snapshot_date, lead(snapshot_date) OVER (PARTITION BY opportunity_id ORDER BY snapshot_date) AS until
  FROM begun
), lengths AS (
  SELECT stage_name,
         CASE WHEN snapshot_date > (SELECT min(snapshot_date) FROM opportunity_snapshots) THEN until - snapshot_date END AS days
  FROM stays
)
SELECT stage_name, count(days) AS completed_stays, CAST(median(days) AS DOUBLE) AS median_days, count(*) - count(days) AS other_stays
FROM lengths GROUP BY stage_name
