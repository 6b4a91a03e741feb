WITH days AS (
  SELECT DISTINCT coalesce(close_date, DATE '2026-02-14') AS business_day FROM fct_opportunities
)
SELECT CAST(d AS DATE) AS business_day
FROM (SELECT min(business_day) AS lo, max(business_day) AS hi FROM days),
     generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
WHERE CAST(d AS DATE) NOT IN (SELECT business_day FROM days)
