SELECT CAST(date_trunc('month', close_date) AS DATE) AS close_month, count(*) AS open_count,
       CAST(round(coalesce(sum(amount * probability) * 0.01, 0), 2) AS DECIMAL(38, 2)) AS weighted_amount
FROM fct_opportunities
WHERE is_closed = false
GROUP BY 1
