SELECT CAST(row_number() OVER (ORDER BY open_amount DESC, account_id) AS INTEGER) AS rank,
       account_id, account_name, open_count, open_amount
FROM (
  SELECT account_id, max(account_name) AS account_name, count(*) AS open_count,
         CAST(round(coalesce(sum(amount), 0), 2) AS DECIMAL(38, 2)) AS open_amount
  FROM fct_opportunities
  WHERE is_closed = false AND account_id IS NOT NULL
  GROUP BY account_id
)
QUALIFY rank <= 10
