SELECT 'stg_accounts' AS model, 'account_id' AS column_name, count(*) FILTER (WHERE account_id IS NULL) AS failures FROM stg_accounts
UNION ALL SELECT 'stg_contacts', 'contact_id', count(*) FILTER (WHERE contact_id IS NULL) FROM stg_contacts
UNION ALL SELECT 'stg_opportunities', 'opportunity_id', count(*) FILTER (WHERE opportunity_id IS NULL) FROM stg_opportunities
UNION ALL SELECT 'current_accounts', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM current_accounts
UNION ALL SELECT 'current_accounts', 'systemmodstamp', count(*) FILTER (WHERE systemmodstamp IS NULL) FROM current_accounts
UNION ALL SELECT 'current_contacts', 'contact_id', count(*) FILTER (WHERE contact_id IS NULL) FROM current_contacts
UNION ALL SELECT 'current_opportunities', 'opportunity_id', count(*) FILTER (WHERE opportunity_id IS NULL) FROM current_opportunities
UNION ALL SELECT 'dim_accounts', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM dim_accounts
UNION ALL SELECT 'fct_opportunities', 'opportunity_id', count(*) FILTER (WHERE opportunity_id IS NULL) FROM fct_opportunities
UNION ALL SELECT 'history_snapshot', 'opportunity_id', count(*) FILTER (WHERE opportunity_id IS NULL) FROM opportunity_snapshots
UNION ALL SELECT 'history_snapshot', 'snapshot_date', count(*) FILTER (WHERE snapshot_date IS NULL) FROM opportunity_snapshots
