SELECT 'stg_accounts' AS model, 'account_type' AS column_name, account_type AS value, count(*) AS n_records
FROM stg_accounts
WHERE account_type IS NOT NULL
  AND account_type NOT IN ('Customer - Direct', 'Customer - Channel', 'Prospect', 'Partner', 'Other')
GROUP BY account_type
UNION ALL
SELECT 'stg_opportunities', 'stage_name', stage_name, count(*)
FROM stg_opportunities
WHERE stage_name IS NOT NULL
  AND stage_name NOT IN ('Prospecting', 'Qualification', 'Needs Analysis', 'Value Proposition',
                         'Id. Decision Makers', 'Proposal/Price Quote', 'Negotiation/Review',
                         'Closed Won', 'Closed Lost')
GROUP BY stage_name
