SELECT 'stg_accounts' AS model, 'account_id' AS column_name, account_id AS value, count(*) AS n_records
FROM stg_accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
UNION ALL SELECT 'current_accounts', 'account_id', account_id, count(*) FROM current_accounts
  WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
UNION ALL SELECT 'current_contacts', 'contact_id', contact_id, count(*) FROM current_contacts
  WHERE contact_id IS NOT NULL GROUP BY contact_id HAVING count(*) > 1
UNION ALL SELECT 'current_opportunities', 'opportunity_id', opportunity_id, count(*) FROM current_opportunities
  WHERE opportunity_id IS NOT NULL GROUP BY opportunity_id HAVING count(*) > 1
UNION ALL SELECT 'dim_accounts', 'account_id', account_id, count(*) FROM dim_accounts
  WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
UNION ALL SELECT 'fct_opportunities', 'opportunity_id', opportunity_id, count(*) FROM fct_opportunities
  WHERE opportunity_id IS NOT NULL GROUP BY opportunity_id HAVING count(*) > 1
