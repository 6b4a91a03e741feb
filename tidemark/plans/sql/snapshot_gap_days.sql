WITH days AS (
  SELECT DISTINCT snapshot_date FROM opportunity_snapshots WHERE snapshot_date IS NOT NULL
)
SELECT CAST(d AS DATE) AS missing_date
FROM (SELECT min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM days),
     generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
WHERE CAST(d AS DATE) NOT IN (SELECT snapshot_date FROM days)
