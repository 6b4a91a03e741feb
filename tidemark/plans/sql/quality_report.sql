WITH counts AS (
  SELECT 'raw_freshness' AS check_name, 'raw_opportunities' AS model, 'warn' AS severity, (SELECT count(*) FROM (SELECT max(extracted_at) AS m FROM raw_opportunities) WHERE m IS NULL OR m < TIMESTAMPTZ '2026-02-22 00:00:00+00' - INTERVAL 7 DAY) AS failures
  UNION ALL SELECT 'not_null_account_id', 'stg_accounts', 'error', (SELECT count(*) FROM stg_accounts WHERE account_id IS NULL)
  UNION ALL SELECT 'unique_account_id', 'stg_accounts', 'error', (SELECT count(*) FROM (SELECT account_id FROM stg_accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1))
  UNION ALL SELECT 'accepted_values_account_type', 'stg_accounts', 'warn', (SELECT count(DISTINCT account_type) FROM stg_accounts WHERE account_type NOT IN ('Customer - Direct', 'Customer - Channel', 'Prospect', 'Partner', 'Other'))
  UNION ALL SELECT 'revenue_cast_failure', 'stg_accounts', 'warn', (SELECT count(*) FROM (SELECT (SELECT count(*) FROM raw_accounts WHERE AnnualRevenue <> '') AS r, (SELECT count(annual_revenue) FROM stg_accounts) AS t) WHERE r > 0 AND (r - t) * 100 > r * 5)
  UNION ALL SELECT 'not_null_contact_id', 'stg_contacts', 'error', (SELECT count(*) FROM stg_contacts WHERE contact_id IS NULL)
  UNION ALL SELECT 'not_null_opportunity_id', 'stg_opportunities', 'error', (SELECT count(*) FROM stg_opportunities WHERE opportunity_id IS NULL)
  UNION ALL SELECT 'accepted_values_stage_name', 'stg_opportunities', 'warn', (SELECT count(DISTINCT stage_name) FROM stg_opportunities WHERE stage_name NOT IN ('Prospecting', 'Qualification', 'Needs Analysis', 'Value Proposition', 'Id. Decision Makers', 'Proposal/Price Quote', 'Negotiation/Review', 'Closed Won', 'Closed Lost'))
  UNION ALL SELECT 'not_null_account_id', 'current_accounts', 'error', (SELECT count(*) FROM current_accounts WHERE account_id IS NULL)
  UNION ALL SELECT 'unique_account_id', 'current_accounts', 'error', (SELECT count(*) FROM (SELECT account_id FROM current_accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1))
  UNION ALL SELECT 'not_null_systemmodstamp', 'current_accounts', 'error', (SELECT count(*) FROM current_accounts WHERE systemmodstamp IS NULL)
  UNION ALL SELECT 'not_null_contact_id', 'current_contacts', 'error', (SELECT count(*) FROM current_contacts WHERE contact_id IS NULL)
  UNION ALL SELECT 'unique_contact_id', 'current_contacts', 'error', (SELECT count(*) FROM (SELECT contact_id FROM current_contacts WHERE contact_id IS NOT NULL GROUP BY contact_id HAVING count(*) > 1))
  UNION ALL SELECT 'not_null_opportunity_id', 'current_opportunities', 'error', (SELECT count(*) FROM current_opportunities WHERE opportunity_id IS NULL)
  UNION ALL SELECT 'unique_opportunity_id', 'current_opportunities', 'error', (SELECT count(*) FROM (SELECT opportunity_id FROM current_opportunities WHERE opportunity_id IS NOT NULL GROUP BY opportunity_id HAVING count(*) > 1))
  UNION ALL SELECT 'relationships_account_id', 'current_opportunities', 'error', (SELECT count(*) FROM current_opportunities o WHERE o.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM current_accounts a WHERE a.account_id = o.account_id))
  UNION ALL SELECT 'not_null_account_id', 'dim_accounts', 'error', (SELECT count(*) FROM dim_accounts WHERE account_id IS NULL)
  UNION ALL SELECT 'unique_account_id', 'dim_accounts', 'error', (SELECT count(*) FROM (SELECT account_id FROM dim_accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1))
  UNION ALL SELECT 'not_null_opportunity_id', 'fct_opportunities', 'error', (SELECT count(*) FROM fct_opportunities WHERE opportunity_id IS NULL)
  UNION ALL SELECT 'unique_opportunity_id', 'fct_opportunities', 'error', (SELECT count(*) FROM (SELECT opportunity_id FROM fct_opportunities WHERE opportunity_id IS NOT NULL GROUP BY opportunity_id HAVING count(*) > 1))
  UNION ALL SELECT 'relationships_account_id', 'fct_opportunities', 'error', (SELECT count(*) FROM fct_opportunities f WHERE f.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_accounts d WHERE d.account_id = f.account_id))
  UNION ALL SELECT 'amount_non_negative', 'fct_opportunities', 'error', (SELECT count(*) FROM fct_opportunities WHERE amount < 0)
  UNION ALL SELECT 'stage_drift', 'fct_opportunities', 'warn', (SELECT count(*) FROM fct_opportunities WHERE stage_name IS NOT NULL AND stage_name NOT IN ('Prospecting', 'Qualification', 'Needs Analysis', 'Value Proposition', 'Id. Decision Makers', 'Proposal/Price Quote', 'Negotiation/Review', 'Closed Won', 'Closed Lost'))
  UNION ALL SELECT 'volume_diagnostic', 'fct_opportunities', 'warn', (SELECT count(*) FROM (SELECT close_date, count(*) AS n FROM fct_opportunities GROUP BY close_date) WHERE n = 0)
  UNION ALL SELECT 'not_null_opportunity_id', 'history_snapshot', 'error', (SELECT count(*) FROM opportunity_snapshots WHERE opportunity_id IS NULL)
  UNION ALL SELECT 'not_null_snapshot_date', 'history_snapshot', 'error', (SELECT count(*) FROM opportunity_snapshots WHERE snapshot_date IS NULL)
  UNION ALL SELECT 'snapshot_grain', 'history_snapshot', 'error', (SELECT count(*) FROM (SELECT opportunity_id, snapshot_date FROM opportunity_snapshots GROUP BY opportunity_id, snapshot_date HAVING count(*) > 1))
)
SELECT check_name, model, severity, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'error' THEN 'fail' ELSE 'warn' END AS status
FROM counts
