WITH counts AS (
  SELECT 'raw_freshness' AS check_name, 'raw_opportunities' AS model, 'warn' AS tag,
         (SELECT count(*) FROM (SELECT max(extracted_at) AS m FROM raw_opportunities)
          WHERE m IS NULL OR m < TIMESTAMPTZ '2026-02-22 00:00:00+00' - INTERVAL 7 DAY) AS failures
  UNION ALL
  SELECT 'revenue_cast_failure', 'stg_accounts', 'warn',
         (SELECT count(*) FROM (SELECT (SELECT count(*) FROM raw_accounts WHERE AnnualRevenue <> '') AS r,
                                       (SELECT count(annual_revenue) FROM stg_accounts) AS t)
          WHERE r > 0 AND (r - t) * 100 > r * 5)
  UNION ALL
  SELECT 'stage_drift', 'fct_opportunities', 'warn',
         (SELECT count(*) FROM fct_opportunities WHERE stage_name NOT IN (
            'Prospecting', 'Qualification', 'Needs Analysis', 'Value Proposition', 'Id. Decision Makers',
            'Proposal/Price Quote', 'Negotiation/Review', 'Closed Won', 'Closed Lost'))
  UNION ALL
  SELECT 'volume_diagnostic', 'fct_opportunities', 'info', 0
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status FROM counts
