SELECT 'current_opportunities' AS model, o.opportunity_id, o.account_id
FROM current_opportunities o
WHERE o.account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM current_accounts a WHERE a.account_id = o.account_id)
UNION ALL
SELECT 'fct_opportunities', f.opportunity_id, f.account_id
FROM fct_opportunities f
WHERE f.account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_accounts d WHERE d.account_id = f.account_id)
