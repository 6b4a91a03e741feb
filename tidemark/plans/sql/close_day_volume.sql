SELECT coalesce(close_date, DATE '2026-02-14') AS business_day, count(*) AS opportunities
FROM fct_opportunities
GROUP BY 1
