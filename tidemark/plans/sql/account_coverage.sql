SELECT d.account_id, d.account_name,
       coalesce(c.contact_count, 0) AS contact_count,
       coalesce(o.open_count, 0) AS open_count,
       CAST(round(coalesce(o.open_sum, 0), 2) AS DECIMAL(38, 2)) AS open_amount
FROM dim_accounts d
LEFT JOIN (SELECT account_id, count(*) AS contact_count FROM current_contacts GROUP BY account_id) c
  ON c.account_id = d.account_id
LEFT JOIN (
  SELECT account_id, count(*) AS open_count, sum(amount) AS open_sum
  FROM fct_opportunities WHERE is_closed = false GROUP BY account_id
) o ON o.account_id = d.account_id
WHERE d.account_id IS NOT NULL
