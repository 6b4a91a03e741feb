SELECT d.account_type, count(*) AS open_count,
       CAST(round(coalesce(sum(f.amount), 0), 2) AS DECIMAL(38, 2)) AS open_amount,
       CAST(round(coalesce(sum(f.amount * f.probability) * 0.01, 0), 2) AS DECIMAL(38, 2)) AS weighted_amount
FROM fct_opportunities f LEFT JOIN dim_accounts d ON f.account_id = d.account_id
WHERE f.is_closed = false
GROUP BY d.account_type
