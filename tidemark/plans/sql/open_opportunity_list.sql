SELECT f.opportunity_id, f.account_id, f.account_name, f.stage_name, f.amount, f.probability, f.close_date
FROM fct_opportunities f JOIN dim_accounts d ON f.account_id = d.account_id
WHERE f.is_closed = false
  AND d.industry = 'Technology'
  AND d.account_type IN ('Customer - Direct', 'Customer - Channel')
  AND d.is_active = true
  AND f.close_date BETWEEN DATE '2026-02-14' AND DATE '2026-05-14'
