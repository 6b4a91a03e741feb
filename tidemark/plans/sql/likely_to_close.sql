SELECT opportunity_id, account_name, stage_name, amount, probability, close_date,
       CAST(round(amount * probability * 0.01, 2) AS DECIMAL(38, 2)) AS weighted_amount
FROM fct_opportunities
WHERE is_closed = false AND probability >= 70
  AND close_date BETWEEN DATE '2026-02-14' AND DATE '2026-03-16'
