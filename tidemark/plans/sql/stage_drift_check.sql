SELECT opportunity_id, stage_name
FROM fct_opportunities
WHERE stage_name IS NOT NULL
  AND stage_name NOT IN ('Prospecting', 'Qualification', 'Needs Analysis', 'Value Proposition',
                         'Id. Decision Makers', 'Proposal/Price Quote', 'Negotiation/Review',
                         'Closed Won', 'Closed Lost')
